"""Label rows using an ordered set of named conditions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(rules: Mapping[str, Column], otherwise: str | None = None) -> Column:
    """Return the name of the first matching rule, or ``otherwise`` if none match."""
    matches = [F.when(condition, name) for name, condition in rules.items()]
    return F.coalesce(*matches, F.lit(otherwise))


def all_matches(rules: Mapping[str, Column]) -> Column:
    """Return the names of all matching rules as a comma-separated string."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in rules.items()]
    )
