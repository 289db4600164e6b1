"""The bridge between array columns and the NumPy solvers that fit many series at once."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from stockcast.sources.schemas import Schema, to_ddl

# Series that a solver handles at once: enough to amortise NumPy calls, few enough for the cache.
SERIES_PER_BLOCK = 400
# A search takes as many steps as its slowest series needs, so more series should share them.
SERIES_PER_SEARCH = 1300

Solver = Callable[..., Mapping[str, Sequence]]


def fit_per_series(
    solver: Solver,
    result: Schema,
    values: Column,
    *extras: Column,
    min_length: int = 1,
    block_size: int = SERIES_PER_BLOCK,
) -> Column:
    """Apply a vectorised solver to an array column, giving a struct of the ``result`` fields.

    The solver gets a block of equally long series as the rows of a matrix. Of the ``extras``, it
    gets an array column the same way, and any other column as one value that the block shares.
    It returns one entry per series for each field. All fields are null for a series that is null,
    too short or not finite, and for one that the solver fails on.
    """
    fields = list(result)

    @F.pandas_udf(to_ddl(result))
    def fit(*columns: pd.Series) -> pd.DataFrame:
        inputs = [column.to_numpy() for column in columns]
        fitted = [(None,) * len(fields)] * len(inputs[0])
        for block in _iter_blocks(inputs, min_length, block_size):
            for position, record in _solve_block(solver, fields, inputs, block):
                fitted[position] = record
        return pd.DataFrame(fitted, columns=fields, dtype=object)

    # The fit is repeatable; the flag only stops the optimizer from copying it into other steps.
    return fit.asNondeterministic()(values, *extras)


def split_into_chunks(rows: np.ndarray) -> list[np.ndarray]:
    """Cut the rows of a search into pieces whose working arrays fit in the cache."""
    return [
        rows[n : n + SERIES_PER_BLOCK]
        for n in range(0, len(rows) or 1, SERIES_PER_BLOCK)
    ]


def _iter_blocks(
    inputs: Sequence[np.ndarray], min_length: int, size: int
) -> Iterator[np.ndarray]:
    groups: dict[tuple, list[int]] = {}
    for position, (values, *extras) in enumerate(zip(*inputs, strict=True)):
        if (
            values is not None
            and len(values) >= min_length
            and np.isfinite(values).all()
        ):
            groups.setdefault((len(values), *filter(np.isscalar, extras)), []).append(
                position
            )
    for positions in groups.values():
        yield from np.array_split(positions, math.ceil(len(positions) / size))


def _solve_block(
    solver: Solver,
    fields: Sequence[str],
    inputs: Sequence[np.ndarray],
    block: np.ndarray,
) -> Iterator[tuple[int, tuple]]:
    parts = (column[block] for column in inputs)
    arguments = [part[0] if np.isscalar(part[0]) else np.stack(part) for part in parts]
    try:
        with np.errstate(all="ignore"):
            fitted = solver(*arguments)
    except (ArithmeticError, np.linalg.LinAlgError):
        # Halve the block until the series at fault stands alone.
        for half in np.array_split(block, 2) if len(block) > 1 else ():
            yield from _solve_block(solver, fields, inputs, half)
        return
    for position, *record in zip(
        block, *(fitted[field] for field in fields), strict=True
    ):
        if np.isfinite(np.hstack(record)).all():
            yield position, tuple(record)
