"""DuckDB reference queries that the tests use to verify each job's output.

Queries read the input tables by name, and an ``{other}`` placeholder inlines another query from
this package as a subquery. NaN is detected by string comparison because DuckDB can optimise
``isnan`` away based on Parquet statistics, which exclude NaN.
"""

import re
from importlib import resources


def statement(name: str) -> str:
    """Load the query in ``<name>.sql`` and expand its placeholders."""
    return expand(
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def expand(sql: str) -> str:
    """Replace each ``{name}`` placeholder in ``sql`` with the named query as a subquery."""
    return re.sub(r"\{(\w+)\}", lambda match: f"(\n{statement(match[1])})", sql)
