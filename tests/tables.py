"""Small input tables for the tests. All data is synthetic."""

import math
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from stockcast.sources.schemas import TABLES, conform_to_schema

LATEST_MONDAY = date(2024, 11, 25)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}
_EDGE_CASE_LABELS = [
    "",
    " ",
    "REVISAR",
    "revisar",
    None,
    'a "b", c\\',
    "línea\r\ndos\n",
    "\t漢字 ",
    "007",
]


def monday(weeks_ago):
    return LATEST_MONDAY - timedelta(weeks=weeks_ago)


def wednesday(weeks_ago):
    return datetime.combine(monday(weeks_ago), datetime.min.time()) + timedelta(
        days=2, hours=9
    )


def sales(units_by_product):
    """Build one movement row per product and week from ``{product: {weeks ago: units}}``."""
    weekly_sales = [
        (p, age, qty)
        for p, weeks in units_by_product.items()
        for age, qty in weeks.items()
    ]
    return [
        (row_id, row_id, f"SO{row_id}", product_id, 1, 100, float(qty), wednesday(age))
        for row_id, (product_id, age, qty) in enumerate(weekly_sales)
    ]


def make_arrow_table(table, rows):
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in TABLES[table].items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_dataframe(spark, table, rows):
    return conform_to_schema(
        spark.createDataFrame(make_arrow_table(table, rows)), table
    )


def series(spark, units_by_product):
    """Build a series DataFrame ending in the latest week, with one customer per nonzero week."""
    rows = [
        (
            p,
            "A",
            monday(len(units) - 1),
            monday(0),
            [*map(float, units)],
            [int(u != 0) for u in units],
        )
        for p, units in units_by_product.items()
    ]
    return spark.createDataFrame(
        rows,
        "product_id bigint, cls string, first_week date, last_week date, "
        "units array<double>, customers array<bigint>",
    )


def write(data_dir, **rows):
    """Write every input table to ``data_dir`` as Parquet; omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table in TABLES:
        pq.write_table(
            make_arrow_table(table, rows.get(table, [])), data_dir / f"{table}.parquet"
        )
    return str(data_dir)


def stop(*_):
    """Simulate an interrupted run by raising in place of a pipeline step."""
    raise InterruptedError("stopped on purpose")


def delete_last_commit(path):
    """Delete the latest checkpoint commit to simulate a stream failing just before committing."""
    commits_dir = path / "checkpoint" / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


def generate_dirty_tables(seed, weeks=110, moves=3000):
    """Generate random tables with nulls, NaN, duplicates, huge IDs, ties and year-boundary dates."""
    rng = random.Random(seed)
    ids = [2**60 + 1, 2**60, -3, 0, *range(1, 37)]
    end = datetime(2023, 1, 15, 23, 59, 59)

    def maybe_replace(value, *replacements):
        return rng.choice(replacements or [None]) if rng.random() < 0.08 else value

    def sample_product_id():
        return maybe_replace(
            rng.choices(ids, [rank**-1.7 for rank in range(1, len(ids) + 1)])[0]
        )

    def sample_quantity():
        return maybe_replace(
            rng.choice([0.0, 0.25, 0.5, 1.0, 3.0, 6.0, 18.0, -2.0]), None, math.nan
        )

    def make_product_row(product_id):
        return (
            product_id,
            maybe_replace(f"P{product_id}", *_EDGE_CASE_LABELS),
            rng.choice(["Tornillo"] * 9 + _EDGE_CASE_LABELS),
            maybe_replace(rng.choice([10, 10, 10, 11])),
            maybe_replace(rng.choice([0.0, 6.0, 6.0, 6.0, 0.3, -1.0]), None, math.nan),
            maybe_replace(
                rng.choice([-1.0, 10.0, 10.5, 30.0, 30.0, 365.0]), None, math.nan, 366.0
            ),
        )

    def make_inventory_row():
        return (
            maybe_replace(rng.choice(ids)),
            maybe_replace(rng.randint(1, 3)),
            sample_quantity(),
            sample_quantity(),
        )

    def add_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 10)

    def make_movement_row(position):
        days_ago = 7 * weeks * (moves - 1 - position) // moves + maybe_replace(
            0, 1, 9, 45
        )
        return (
            maybe_replace(rng.randrange(moves * 4)),
            maybe_replace(
                f"SO{(position + rng.randrange(90)) // 3}",
                None,
                "",
                "S/N",
                "so1",
                " SO1",
            ),
            sample_product_id(),
            maybe_replace(rng.randint(1, 3)),
            maybe_replace(rng.randint(1, 12)),
            sample_quantity(),
            maybe_replace(
                end
                - timedelta(
                    min(days_ago, 7 * weeks - 1), seconds=maybe_replace(0, 86399)
                )
            ),
        )

    history = [make_movement_row(position) for position in range(moves)]
    history = [
        maybe_replace(row, history[max(0, index - 5)])
        for index, row in enumerate(history)
    ]
    movements = [(2**55 + 3 * index, *row) for index, row in enumerate(history)]
    snapshot_times = [
        end - timedelta(days=days) for days in (200, 140, 61.5, 30, 29, 7)
    ]
    return {
        "movements": rng.sample(movements, len(movements)),
        "products": add_duplicates(
            [make_product_row(maybe_replace(rng.choice(ids))) for _ in range(55)]
        ),
        "inventory": add_duplicates([make_inventory_row() for _ in range(70)]),
        "inventory_history": add_duplicates(
            [(rng.choice(snapshot_times), *make_inventory_row()) for _ in range(350)]
        ),
        "product_revisions": [
            (
                5 * index,
                end + timedelta(hours=rng.randrange(150)),
                *make_product_row(sample_product_id()),
            )
            for index in range(250)
        ],
    }
