"""Tests for workbook decoding, validation and ingestion."""

import math
import os
import time
from datetime import datetime
from pathlib import Path

import pytest

from stockcast.plans import sales, workbooks
from stockcast.sources.file_ledger import FileLedger
from stockcast.sources.schemas import INVENTORY
from stockcast.sources.workbook_files import read_workbooks, scan_workbooks
from stockcast.sources.workbooks import decode_workbooks, get_file_statuses
from stockcast.streaming.workbooks import WorkbookLoader
from tests import tables
from tests.activity import watch
from tests.compare import query
from tests.spreadsheets import RawCell, build_workbook

MOVE_HEADERS = [
    "mov_id",
    "so",
    "product_id",
    "wh_id",
    "customer_id",
    "product_qty",
    "date",
]
STOCK_WORKBOOK = build_workbook(
    [list(INVENTORY), (1, 1, 2.5, 0), (1, 2, -1, None), ("NA", "words", None, None)]
)
# These workbooks are deliberately invalid to simulate bad file deliveries.
TRUNCATED_WORKBOOK = STOCK_WORKBOOK[:-30]
FLIPPED_BYTE_WORKBOOK = STOCK_WORKBOOK.replace(b"<sheetData/>", b"<sheetDada/>")
MALFORMED_XML_WORKBOOK = build_workbook([list(INVENTORY), [1], [RawCell("n", "<v>")]])
MISSPELT_HEADERS_WORKBOOK = build_workbook(
    [["product_id", "WH_ID", "on_hand ", "reserved_quantity"], [1]]
)
# File ID, kind and content, then the expected status, missing headers, data row count
# and, for duplicates, the ID of the original file.
FILE_STATUS_CASES = [
    (1, "inventory", STOCK_WORKBOOK, "ok", None, 2, None),
    (2, "inventory", TRUNCATED_WORKBOOK, "unreadable", None, None, None),
    (3, "inventory", b"", "unreadable", None, None, None),
    (4, "inventory", b"product_id,wh_id\n1,1\n", "unreadable", None, None, None),
    (5, "inventory", FLIPPED_BYTE_WORKBOOK, "unreadable", None, None, None),
    (6, "inventory", MALFORMED_XML_WORKBOOK, "unreadable", None, None, None),
    (
        7,
        "inventory",
        MISSPELT_HEADERS_WORKBOOK,
        "missing_columns",
        "on_hand,wh_id",
        None,
        None,
    ),
    (8, "inventory", build_workbook([list(INVENTORY)]), "ok", None, 0, None),
    (9, "stock", STOCK_WORKBOOK, "unknown_kind", None, None, 1),
    (10, "inventory", STOCK_WORKBOOK, "ok", None, 2, 1),
    (11, "products", b"", "unreadable", None, None, 3),
]


def drop(folder, files):
    folder.mkdir(exist_ok=True)
    for file_id, kind, content, *_ in files:
        (folder / f"{kind}_{file_id}.xlsx").write_bytes(content)
    return str(folder)


def moves(*warehouse_ids):
    return build_workbook(
        [MOVE_HEADERS, *[[1, "SO1", 1, wh_id, 1, 2, 45383] for wh_id in warehouse_ids]]
    )


def collect_sorted_rows(df):
    return sorted(
        map(tuple, df.drop("file_path", "src_row").collect()), key=lambda row: row[:2]
    )


def test_cells_are_cast_to_column_type(spark, tmp_path):
    rich_text = RawCell(
        "inlineStr", "<is><r><t>Tu</t></r><r><t>erca </t></r><rPh><t>x</t></rPh></is>"
    )
    cases = [
        (7, 7, 7.0, "7"),
        (2**60 + 1, 2**60 + 1, 2.0**60, str(2**60 + 1)),
        (2.5, None, 2.5, "2.5"),
        (RawCell("n", "<f>A1*2</f><v>1.2E3</v>"), 1200, 1200.0, "1.2E3"),
        (RawCell("n", "<v>1E30</v>"), None, 1e30, "1E30"),
        ("007", 7, 7.0, "007"),
        ("-12.0", -12, -12.0, "-12.0"),
        ("1e3", None, None, "1e3"),
        ("5\n", None, None, "5\n"),
        ("3 pzas", None, None, "3 pzas"),
        ("Infinity", None, None, "Infinity"),
        (" NA", None, None, " NA"),
        ("a_x000D_b_x005F_x000D_", None, None, "a\rb_x000D_"),
        (rich_text, None, None, "Tuerca "),
        (RawCell("str", "<f>B2</f><v>ñ漢</v>"), None, None, "ñ漢"),
        (RawCell("b", "<v>1</v>"), None, None, "TRUE"),
        *[
            (missing, None, None, None)
            for missing in ("", "N/A", "None", RawCell("e", "<v>#REF!</v>"))
        ],
    ]
    headers = [
        "sale_delay",
        *[None] * 25,
        "note",
        "vendor_id",
        "multiple",
        "description",
    ]
    sheet = [[*headers, "default_code", "product_id"]]
    sheet += [[1, *[None] * 25, "x", cell, cell, cell] for cell, *_ in cases]
    input_dir = drop(tmp_path, [(4, "products", build_workbook(sheet))])
    products_df = workbooks.ingest_product_workbooks(spark, input_dir)
    assert collect_sorted_rows(
        products_df.select("sheet_row", "vendor_id", "multiple", "description")
    ) == [
        (sheet_row, *expected)
        for sheet_row, (_, *expected) in enumerate(cases, start=2)
    ]


def test_dates_use_workbook_date_system(spark, tmp_path):
    def build_sheet(*dates):
        return [MOVE_HEADERS, *[[1, "SO1", 1, 1, 1, 1, date] for date in dates]]

    dates = [
        45383.4345717593,
        45383.999999,
        1,
        61,
        RawCell("d", "<v>2024-04-01T08:00:00</v>"),
    ]
    files = [
        (1, "movements", build_workbook(build_sheet(*dates, "45383", 1e300))),
        (
            2,
            "movements",
            build_workbook(
                build_sheet(43921.5, 1), uses_1904=True, inline=True, addresses=False
            ),
        ),
    ]
    movements_df = workbooks.ingest_movement_workbooks(spark, drop(tmp_path, files))
    assert [row[-1] for row in collect_sorted_rows(movements_df)] == [
        datetime(2024, 4, 1, 10, 25, 47),
        datetime(2024, 4, 2),
        datetime(1900, 1, 1),
        datetime(1900, 3, 1),
        datetime(2024, 4, 1, 8),
        None,
        None,
        datetime(2024, 4, 1, 12),
        datetime(1904, 1, 2),
    ]


def test_file_id_and_kind_are_parsed_from_file_name(spark, tmp_path):
    expected = {
        "movements_00102.xlsx": (102, "movements"),
        "products.xlsx": (0, "products"),
        "Lista de productos.xlsx": (0, "products"),
        "Norte + Sur inventario_7.xlsx": (7, "inventory"),
        "BD Movimientos.xlsx": (0, "movements"),
        "Movimientos de productos.xlsx": (0, "Movimientos de productos"),
        "notes.v2.txt": (0, "notes.v2"),
    }
    for name in expected:
        (tmp_path / name).write_bytes(STOCK_WORKBOOK)
    files = scan_workbooks(spark, str(tmp_path)).collect()
    assert {
        Path(file.file_path).name: (file.file_id, file.sheet_kind) for file in files
    } == expected
    assert scan_workbooks(spark, str(tmp_path), "products").count() == 4


def test_ingest_quarantines_invalid_files_and_overwrites_table(spark, tmp_path):
    input_dir = drop(tmp_path / "in", FILE_STATUS_CASES)
    out_dir = str(tmp_path / "out")
    for _ in range(2):
        inventory_df = workbooks.ingest_inventory_workbooks(spark, input_dir, out_dir)
    assert collect_sorted_rows(inventory_df) == [
        (file_id, *row)
        for file_id in (1, 10)
        for row in [(2, 1, 1, 2.5, 0), (3, 1, 2, -1, None)]
    ]
    quarantine_df = spark.read.parquet(
        f"{out_dir}/quarantined_inventory_workbooks.parquet"
    )
    invalid_files = [*FILE_STATUS_CASES[1:7], FILE_STATUS_CASES[8]]
    assert collect_sorted_rows(quarantine_df.select("file_id", "status")) == [
        (file[0], file[3]) for file in invalid_files
    ]


def test_every_file_is_loaded_or_quarantined_unless_of_another_kind(spark, tmp_path):
    expected_order = [
        "BD Movimientos.xlsx",
        "Norte movimientos.xlsx",
        "Sur movimientos.xlsx",
        "_movements.xlsx",
        "movements_7.xlsx",
        "movements_7 (1).xlsx",
        "movements_2024-06.xlsx",
        "movements_20240612093000.xlsx",
    ]
    expected_quarantine = {
        "ventas.xlsx": "unknown_kind",
        "_stock": "unknown_kind",
        "movements 100% + ñ#?.xlsx": "unreadable",
    }
    input_dir = drop(tmp_path / "in", FILE_STATUS_CASES[:3])
    for wh_id, name in enumerate([*expected_order, *expected_quarantine]):
        Path(input_dir, name).write_bytes(b"" if "%" in name else moves(wh_id))
    movements_df = workbooks.ingest_movement_workbooks(spark, input_dir, str(tmp_path))
    assert [
        Path(row.file_path).name for row in movements_df.orderBy("src_row").collect()
    ] == expected_order
    assert movements_df.select("src_row").distinct().count() == len(expected_order)
    quarantine_df = spark.read.parquet(
        f"{tmp_path}/quarantined_movements_workbooks.parquet"
    )
    assert {
        Path(row.file_path).name: row.status for row in quarantine_df.collect()
    } == expected_quarantine
    [line] = sales.order_lines(spark, str(tmp_path)).collect()
    assert (line.wh_id, line.product_qty) == (0, 2.0 * len(expected_order))


def test_explicit_paths_are_not_globbed_and_each_gets_a_status(spark, tmp_path):
    valid_names = [
        "stock [1].xlsx",
        "_stock.xlsx",
        "_stock",
        ".stock",
        "a{b,c}*?\\:%20#\n ñ.gz",
        "[x]/_1",
    ]
    for name in [*valid_names, "stock 1.xlsx"]:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(STOCK_WORKBOOK)
    existing_paths = [
        *(f"{tmp_path}/{name}" for name in valid_names[:-1]),
        f"file://{tmp_path}/[x]/",
    ]
    missing_paths = [
        f"{tmp_path}/absent.xlsx",
        f"{tmp_path}/*.xlsx",
        f"{tmp_path}/_stock/in",
        "",
        None,
    ]
    files_df = read_workbooks(
        spark, [("inventory", path) for path in existing_paths + missing_paths]
    )
    statuses = (
        get_file_statuses(decode_workbooks(files_df)).orderBy("file_id").collect()
    )
    assert [row.status for row in statuses] == ["ok"] * len(valid_names) + [
        "not_found"
    ] * len(missing_paths)
    assert [row.file_path for row in statuses[:6]] == [
        f"file:{tmp_path}/{name}" for name in valid_names
    ]


def test_many_paths_are_read_in_a_single_scan(spark, tmp_path, capsys):
    paths = [tmp_path / f"{index}.xlsx" for index in range(1000)]
    for path in paths:
        path.write_bytes(STOCK_WORKBOOK)
    with watch(spark) as activity:
        files_df = read_workbooks(spark, [("inventory", str(path)) for path in paths])
        assert files_df.filter(files_df.file_bytes == STOCK_WORKBOOK).count() == 1000
    files_df.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        plan.count(") Scan") == plan.count(") MapInArrow") == 1 and not activity.scans
    )


def test_missing_input_dir_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        workbooks.ingest_product_workbooks(spark, f"{tmp_path}/absent")


def test_validation_assigns_a_status_to_every_file(spark, tmp_path):
    rows = [
        (file_id, "same.xlsx", kind, content)
        for file_id, kind, content, *_ in FILE_STATUS_CASES
    ]
    data_dir = tables.write(tmp_path, workbooks=rows)
    validation_df = workbooks.validate_workbooks(spark, data_dir, str(tmp_path))
    assert collect_sorted_rows(validation_df) == [
        (file_id, kind, *expected) for file_id, kind, _, *expected in FILE_STATUS_CASES
    ]
    assert spark.read.parquet(f"{tmp_path}/quarantined_workbooks.parquet").count() == 8


def test_stream_loads_each_file_once_across_restarts_and_replays(spark, tmp_path):
    loader = WorkbookLoader(spark, str(tmp_path / "tables"))
    loader.follow(
        drop(tmp_path / "in", FILE_STATUS_CASES[3:]), files_per_batch=5
    ).awaitTermination()
    tables.delete_last_commit(tmp_path / "tables")
    loader.follow(drop(tmp_path / "in", FILE_STATUS_CASES[:2])).awaitTermination()
    loader.follow(drop(tmp_path / "in", FILE_STATUS_CASES[2:3])).awaitTermination()
    assert collect_sorted_rows(loader.summary()) == [
        (file_id, kind, status, *((2, 1, 1.5) if data_rows else (0, 0, 0.0)))
        for file_id, kind, _, status, _, data_rows, _ in FILE_STATUS_CASES
    ]


def test_stream_tracks_each_unnumbered_or_empty_file_separately(spark, tmp_path):
    content_by_region = {
        "Norte": moves(1),
        "Sur": moves(1, 2),
        "Este": b"",
        "Oeste": b"",
    }
    input_dir = drop(tmp_path / "in", [])
    for region, content in content_by_region.items():
        Path(input_dir, f"{region} movimientos.xlsx").write_bytes(content)
    loader = WorkbookLoader(spark, str(tmp_path / "tables"))
    loader.follow(input_dir, files_per_batch=2).awaitTermination()
    files = loader.summary().collect()
    assert sorted(
        (Path(f.file_path).name.split()[0], f.status, f.row_count) for f in files
    ) == [
        ("Este", "unreadable", 0),
        ("Norte", "ok", 1),
        ("Oeste", "unreadable", 0),
        ("Sur", "ok", 2),
    ]

    # Both files grow, but only the previously rejected one is reprocessed.
    for region in ("Este", "Norte"):
        Path(input_dir, f"{region} movimientos.xlsx").write_bytes(moves(1, 2, 3))
    loader.follow(input_dir).awaitTermination()
    assert [f.row_count for f in loader.summary().orderBy("file_path").collect()] == [
        3,
        1,
        0,
        2,
    ]


def test_backdated_file_loads_exactly_once_despite_interruption(
    spark, tmp_path, monkeypatch
):
    def run_loader():
        loader = WorkbookLoader(spark, str(tmp_path / "tables"))
        loader.follow(input_dir).awaitTermination()
        return collect_sorted_rows(
            loader.summary().select("file_id", "status", "row_count")
        )

    input_dir = drop(tmp_path / "in [1]", FILE_STATUS_CASES[:1])
    assert run_loader() == [(1, "ok", 2)]
    drop(Path(input_dir), FILE_STATUS_CASES[9:10])
    os.utime(f"{input_dir}/inventory_10.xlsx", (0, time.time() - 366 * 86400))
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(FileLedger, "settle", tables.stop)
        run_loader()
    assert run_loader() == run_loader() == [(1, "ok", 2), (10, "ok", 2)]


def test_running_stream_loads_upload_only_after_rename(spark, tmp_path):
    input_dir = Path(drop(tmp_path / "in", []))
    (input_dir / "_inventory_1.xlsx").write_bytes(STOCK_WORKBOOK)
    loader = WorkbookLoader(spark, str(tmp_path / "tables"))
    stream = loader.follow(str(input_dir), interval="1 second")

    def collect_summary_after_two_triggers():
        target_progress_count = len(stream.recentProgress) + 2
        while len(stream.recentProgress) < target_progress_count:
            stream.awaitTermination(0.2)
        return collect_sorted_rows(loader.summary().select("file_id", "row_count"))

    try:
        assert collect_summary_after_two_triggers() == []
        (input_dir / "_inventory_1.xlsx").rename(input_dir / "inventory_1.xlsx")
        assert collect_summary_after_two_triggers() == [(1, 2)]
    finally:
        stream.stop()


def test_downstream_jobs_read_ingested_movements_in_file_order(spark, tmp_path):
    files = [(10, "movements", moves(5)), (9, "movements", moves(None, 7, 6))]
    workbooks.ingest_movement_workbooks(
        spark, drop(tmp_path / "in", files), str(tmp_path)
    )
    [line] = sales.order_lines(spark, str(tmp_path)).collect()
    assert (line.wh_id, line.product_qty) == (7, 8.0)
