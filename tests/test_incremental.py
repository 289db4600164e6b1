"""Tests for incremental table updates, including replayed and interrupted batches."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from stockcast.functions import exact_sums
from stockcast.operators.revisions import ProductMaster, parameter_history
from stockcast.operators.sales_store import SalesStore
from stockcast.plans import incremental
from stockcast.plans.sql import statement
from stockcast.sources.batch_tables import BatchTable, PartitionedUpsertTable
from stockcast.sources.sorted_tables import SortedTable
from stockcast.sources.tables import read_table
from stockcast.storage import create_local_dataframe
from tests import tables
from tests.activity import watch
from tests.compare import assert_same_rows, query, collect_records
from tests.tables import monday, wednesday


def collect_sorted_tuples(df):
    return sorted(map(tuple, df.collect()))


def make_local_df(spark, rows, *columns):
    return create_local_dataframe(spark, **dict(zip(columns, map(list, zip(*rows)))))


def test_upsert_table_supports_upserts_deletes_and_time_travel(spark, tmp_path):
    schema = {"id": "int", "name": "string"}
    table = PartitionedUpsertTable(
        spark, str(tmp_path), schema, ["id"], layout="id % 2", max_versions=2
    )
    batches = {
        1: [(1, "a", False), (2, "b", False)],
        4: [(1, None, True), (3, "c", False)],
        5: [(1, "again", False), (3, "changed", False)],
    }
    assert collect_sorted_tuples(table.read()) == []
    for batch_id in (1, 4, 1, 5, 4):
        batch_df = spark.createDataFrame(
            batches[batch_id], "id int, name string, deleted boolean"
        )
        table.upsert(batch_df, batch_id)

    assert collect_sorted_tuples(table.read()) == [
        (1, "again"),
        (2, "b"),
        (3, "changed"),
    ]
    assert collect_sorted_tuples(table.read(as_of=4)) == [(2, "b"), (3, "c")]
    assert collect_sorted_tuples(table.read(as_of=3)) == [(1, "a"), (2, "b")]
    assert collect_sorted_tuples(table.read(matching=spark.range(2, 9))) == [
        (2, "b"),
        (3, "changed"),
    ]
    assert collect_sorted_tuples(table.changes(5)) == batches[5]
    # Only the repeatedly updated partition was compacted into a later batch.
    partition_dirs = {
        "/".join(path.split("/")[-3:-1]) for path in table.read().inputFiles()
    }
    assert partition_dirs == {"batch_1/part=0", "batch_5/part=1"}


def test_partition_compaction_is_staggered_across_batches(spark, tmp_path):
    table = PartitionedUpsertTable(
        spark, str(tmp_path), {"id": "int"}, ["id"], "id % 4", max_versions=2
    )
    for batch_id in range(4):
        table.upsert(spark.range(8 * batch_id, 8 * batch_id + 8), batch_id)
    row_counts = [
        spark.read.parquet(f"{tmp_path}/changes/batch_{batch_id}").count()
        for batch_id in range(4)
    ]
    assert row_counts == [8, 8, 8 + 2 * 4, 8 + 2 * 6] and table.read().count() == 32


def test_sorted_table_prunes_reads_and_avoids_full_rewrites(spark, tmp_path):
    schema, rng, expected = (
        {"so": "string", "item": "int", "value": "int"},
        random.Random(0),
        {},
    )
    table = SortedTable(spark, str(tmp_path), schema, ["so", "item"], max_pile=3)
    for batch_id in range(7):
        end = 8000 + 100 * batch_id
        row_ids = [
            *range(end - 100, end),
            *rng.sample(range(end - 100), 30 if batch_id else 7900),
        ]
        rows = [
            (f"SO{n // 2:05}", n % 2, batch_id, batch_id > 0 and n % 7 == 0)
            for n in row_ids
        ]
        table.upsert(make_local_df(spark, rows, *schema, "deleted"), batch_id)
        expected |= {row[:2]: row for row in rows}
        rows_written = spark.read.parquet(
            f"{tmp_path}/changes/batch_{batch_id}"
        ).count()
        assert rows_written <= len(rows) + 3 * 256

    live_rows = sorted(row[:3] for row in expected.values() if not row[3])
    assert collect_sorted_tuples(table.read()) == live_rows
    lookup_keys = ["", "SO00000", "SO02000", live_rows[-1][0], "ZZ"]
    with watch(spark) as activity:
        actual = collect_sorted_tuples(
            table.read(matching=make_local_df(spark, zip(lookup_keys), "so"))
        )
    assert actual == [row for row in live_rows if row[0] in lookup_keys]
    assert activity.rows_read(tmp_path) < 0.25 * len(live_rows)


def test_exact_sum_fully_cancels_retracted_terms(spark):
    rng = random.Random(2)
    retracted = [
        7501234567890.0,
        1.7e308,
        -5e-324,
        math.inf,
        -math.inf,
        math.nan,
        2.0**27,
        None,
    ]
    retained = [
        [5.3],
        [0.0],
        [1e16, 0.1, -1e16],
        [2.0**27, 0.3 - 2.0**27],
        [2.0**54 - 2],
    ]
    for max_exp in range(0, 300, 7):
        retained.append(
            [
                rng.uniform(-1, 1) * 10 ** rng.randint(-max_exp, max_exp)
                for _ in range(9)
            ]
        )
    expected = [float(sum(map(Fraction, terms))) for terms in retained]
    retained += [[1.0, math.inf], [-math.inf], [math.inf, -math.inf], [math.nan]]
    expected += [math.inf, -math.inf, math.nan, math.nan]
    rows = [
        (key, term, 1)
        for key, terms in enumerate(retained)
        for term in terms + retracted
    ]
    rows += [(key, term, -1) for key in range(len(retained)) for term in retracted]
    digits = exact_sums.to_digits(F.col("term"), F.col("sign"))
    terms = make_local_df(spark, rows, "key", "term", "sign").withColumn(
        "digits", digits
    )
    sums = exact_sums.sum_digits_by_key(terms, ["key"], "digits", "sign").orderBy("key")
    values, counts = zip(
        *sums.select(exact_sums.from_digits(F.col("digits")), "sign").collect()
    )
    assert values == pytest.approx(expected, rel=1e-15, abs=0, nan_ok=True)
    assert counts == tuple(map(len, retained))


def test_retracting_huge_or_infinite_line_restores_weekly_total(spark, tmp_path):
    store = SalesStore(spark, str(tmp_path))
    barcode_qty = 7501234567890.0
    first_batch = [
        ("A", 1, 5.3, 2),
        ("B", 1, barcode_qty, 2),
        ("C", 2, 5.0, 2),
        ("D", 2, math.inf, 2),
    ]
    second_batch = [("B", 1, -barcode_qty, 0), ("D", 2, 1.0, 0)]
    for batch_id, batch in enumerate([first_batch, second_batch, [("D", 2, 0.0, 0)]]):
        moves = [
            (batch_id, 1, so, item, 1, 9, qty, wednesday(age))
            for so, item, qty, age in batch
        ]
        store.merge(tables.make_dataframe(spark, "movements", moves), batch_id)
    assert [row[2] for row in collect_sorted_tuples(store.weekly_sales())] == [
        5.3,
        0.0,
        5.0,
        math.inf,
    ]
    assert collect_sorted_tuples(store.weekly_changes(2)) == []


def test_later_delivery_moves_order_line_to_new_week(spark, tmp_path):
    store = SalesStore(spark, str(tmp_path))
    first_batch = [
        (10, 1, "A", 1, 1, 100, 2.0, wednesday(3)),
        (11, 2, "B", 1, 1, 100, 4.0, wednesday(2)),
        (12, 3, "C", 1, 1, 200, 8.0, None),
        (13, 4, "D", 2, 1, 100, 1.0, wednesday(2)),
    ]
    second_batch = [
        (20, 5, "A", 1, 1, 300, 3.0, wednesday(0)),
        (21, 6, "B", 1, 1, 100, -4.0, wednesday(5)),
        (22, 7, "C", 1, 1, 100, 1.0, wednesday(0)),
        (23, 8, "D", 2, 1, 100, 0.0, wednesday(2)),
    ]
    for batch_id, rows in [
        (0, first_batch),
        (1, second_batch),
        (1, second_batch),
        (0, first_batch),
    ]:
        store.merge(tables.make_dataframe(spark, "movements", rows), batch_id)

    assert collect_sorted_tuples(store.weekly_sales()) == [
        (1, monday(2), 0.0, 1, 1),
        (1, monday(0), 14.0, 2, 2),
        (2, monday(2), 1.0, 1, 1),
    ]
    assert collect_sorted_tuples(store.weekly_changes(1)) == [
        (1, monday(3), "deleted", 2.0, None, None, None),
        (1, monday(2), "updated", 4.0, 0.0, 1, 1),
        (1, monday(0), "inserted", None, 14.0, 2, 2),
    ]


@pytest.mark.parametrize("unfinished", [1, 2, 3])
def test_interrupted_merge_can_be_rerun(spark, messy_dir, tmp_path, unfinished):
    incremental.merge_weekly_sales(spark, messy_dir, str(tmp_path))
    for table in ["order_lines", "customer_weeks", "weekly_sales"][-unfinished:]:
        max(tmp_path.glob(f"{table}/commits/[0-9]*")).unlink()
    changes_df = incremental.merge_weekly_sales(spark, messy_dir, str(tmp_path))
    assert_same_rows(
        collect_records(changes_df), query(statement("merge_weekly_sales"), messy_dir)
    )
    stored_df = SalesStore(spark, str(tmp_path)).weekly_sales()
    assert_same_rows(
        collect_records(stored_df), query(statement("weekly_sales"), messy_dir)
    )


def test_small_batch_scans_small_fraction_of_store(spark, medium_dir, tmp_path):
    moves_df = read_table(spark, medium_dir, "movements")
    store = SalesStore(spark, str(tmp_path))
    offsets = sorted(row[0] for row in moves_df.select("src_row").collect())
    store.catch_up(moves_df, offsets[-11])
    with watch(spark) as activity:
        store.catch_up(moves_df, offsets[-1])

    stored_count = sum(
        table.read().count() for table in (store.lines, store.customers, store.weekly)
    )
    assert 0 < activity.rows_read(tmp_path) < 0.1 * stored_count
    assert_same_rows(
        collect_records(store.weekly_sales()),
        query(statement("weekly_sales"), medium_dir),
    )


def test_full_week_batch_scans_small_fraction_of_order_lines(
    spark, medium_dir, tmp_path
):
    moves_df = read_table(spark, medium_dir, "movements")
    store = SalesStore(spark, str(tmp_path))
    high_watermark = incremental._start_of_latest_week(moves_df) - 1
    store.catch_up(moves_df, high_watermark)
    with watch(spark) as activity:
        store.catch_up(moves_df, 2**62)
    assert moves_df.filter(moves_df.src_row > high_watermark).count() > 300
    assert (
        0
        < activity.rows_read(tmp_path / "order_lines")
        < 0.2 * store.lines.read().count()
    )


def test_skewed_product_lines_are_not_shuffled_to_one_task(spark, tmp_path):
    store = SalesStore(spark, str(tmp_path))
    moves = [(n, n, f"SO{n}", 1, 1, n % 3000, 1.0, wednesday(0)) for n in range(6000)]
    with watch(spark) as activity:
        for batch_id, rows in enumerate([moves[:4000], moves[4000:]]):
            store.merge(tables.make_dataframe(spark, "movements", rows), batch_id)
    assert 0 < max(activity.shuffled_by("product_id", "week_start")) < 50
    assert collect_sorted_tuples(store.weekly_sales()) == [
        (1, monday(0), 6000.0, 3000, 6000)
    ]


def test_jvm_calls_do_not_grow_with_batch_history(spark, tmp_path, monkeypatch):
    upsert_table = PartitionedUpsertTable(
        spark, f"{tmp_path}/keyed", {"id": "int"}, ["id"], max_versions=1
    )
    append_table = BatchTable(spark, f"{tmp_path}/appended", {"id": "int"})
    client = spark.sparkContext._gateway._gateway_client
    call_counts = []
    original_send = client.send_command

    def count_and_send(command, *args, **kwargs):
        call_counts[-1] += command.startswith("c\n")
        return original_send(command, *args, **kwargs)

    for batch_id in range(8):
        call_counts.append(0)
        monkeypatch.setattr(client, "send_command", count_and_send)
        upsert_table.upsert(spark.range(1), batch_id)
        append_table.append(spark.range(1), batch_id)
        assert len(append_table.batches()) == batch_id + 1
    assert call_counts[2] == call_counts[-1] > 0


def test_revision_backlog_can_be_processed_across_runs(spark, messy_dir, tmp_path):
    partial_df = incremental.upsert_product_master(
        spark, messy_dir, str(tmp_path), up_to=400
    )
    assert 0 < max(row["rev_id"] or 0 for row in collect_records(partial_df)) <= 400
    master_df = incremental.upsert_product_master(spark, messy_dir, str(tmp_path))
    assert_same_rows(
        collect_records(master_df), query(statement("upsert_product_master"), messy_dir)
    )


def test_merge_handles_out_of_order_and_duplicate_revisions(spark, messy_dir, tmp_path):
    master = ProductMaster(spark, str(tmp_path))
    master.load(read_table(spark, messy_dir, "products"))
    revisions_df = read_table(spark, messy_dir, "product_revisions")
    for batch_id, predicate in enumerate(
        ["rev_id > 900", "rev_id < 300", "rev_id BETWEEN 200 AND 1000"]
    ):
        master.merge(revisions_df.filter(predicate), batch_id)
    assert_same_rows(
        collect_records(master.read()),
        query(statement("upsert_product_master"), messy_dir),
    )


def test_late_stale_revision_does_not_restore_deleted_product(spark, tmp_path):
    master = ProductMaster(spark, str(tmp_path))
    master.load(
        tables.make_dataframe(
            spark, "products", [(1, "P1", "Anvil", 10, 1.0, 20.0)] * 2
        )
    )
    invalid_revision = (1, wednesday(0), 1, "P1", "Anvil", None, 1.0, 20.0)
    stale_revision = (2, wednesday(1), 1, "P1", "Anvil", 11, 1.0, 20.0)
    for batch_id, revision in enumerate([invalid_revision, stale_revision]):
        master.merge(
            tables.make_dataframe(spark, "product_revisions", [revision]), batch_id
        )
    assert master.read().collect() == []


@pytest.mark.parametrize("slices", [3, 40])
def test_parameter_history_is_correct_across_partition_boundaries(
    spark, spark_settings, tmp_path, slices
):
    spark_settings(
        {
            "spark.sql.shuffle.partitions": slices,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    vendors = [1] * 30 + [2, 1, None, None] + [3] * 25 + [1, 2] * 8 + [None] * 20
    vendor_revisions = [
        (n, wednesday(-n), 5, "P", "x", v, None, None) for n, v in enumerate(vendors)
    ]
    dirty_revisions = [
        (1000 + row[0], *row[1:])
        for row in tables.generate_dirty_tables(seed=7)["product_revisions"]
    ]
    data_dir = tables.write(
        tmp_path, product_revisions=vendor_revisions + dirty_revisions
    )
    history_df = parameter_history(read_table(spark, data_dir, "product_revisions"))
    assert_same_rows(
        collect_records(history_df),
        query(statement("product_parameter_history"), data_dir),
    )


def test_merge_does_not_stage_order_lines(spark, tmp_path):
    moves = tables.sales(
        {product: dict.fromkeys(range(10), 2) for product in range(40)}
    )
    store = SalesStore(spark, str(tmp_path))
    store.merge(tables.make_dataframe(spark, "movements", moves[:10]), 0)
    with watch(spark) as activity:
        store.merge(tables.make_dataframe(spark, "movements", moves[10:]), 1)
    assert activity.rows_read("/staged-") == 0
    assert collect_sorted_tuples(store.weekly_sales().groupBy("units").count()) == [
        (2.0, 400)
    ]
