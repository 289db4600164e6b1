"""Returns are matched incrementally, independent of Arrow batch boundaries."""

import random

import pyarrow as pa
import pytest

from stockcast.operators import returns
from tests.tables import monday


def entries(num_rows):
    rng = random.Random(3)
    return pa.RecordBatch.from_pylist(
        [
            {
                "product_id": i // 20,
                "customer_id": i // 10,
                "so": f"SO{i}",
                "week_start": monday(0),
                "slice": i // 75,
                "place": i,
                "units": rng.choice([5.0, 2.0, -3.0]),
            }
            for i in range(num_rows)
        ]
    )


def split_into_batches(rows, batch_size):
    return (
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    )


def test_matches_are_yielded_before_input_is_exhausted():
    batches = split_into_batches(entries(300), 30)
    next(returns._match_partition(batches))
    assert len(list(batches)) == 9


@pytest.mark.parametrize("size", [1, 7, 10, 75])
def test_matches_are_independent_of_batch_size(size):
    def collect_matches(batches):
        return sorted(
            repr(row)
            for batch in returns._match_partition(batches)
            for row in batch.to_pylist()
        )

    assert (
        collect_matches(split_into_batches(entries(300), size))
        == collect_matches([entries(300)])
        != []
    )
