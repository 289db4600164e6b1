"""Property-based tests for cell extraction from generated and deliberately corrupted workbooks."""

import io
import zipfile
from contextlib import suppress

from hypothesis import given, settings
from hypothesis import strategies as st

from stockcast.sources import xlsx
from tests.spreadsheets import build_workbook

HEADERS = [f"column {index}" for index in range(30)]
SAMPLE_WORKBOOK = build_workbook([HEADERS[:3], [1, "text", 2.5], [None, "more", 3]])

texts = st.text(
    st.characters(categories=["L", "N", "P", "S", "Zs"], exclude_characters="_")
)
cells = st.one_of(
    texts, st.sampled_from(["\r\n", " \t "]), st.integers(), st.floats(-1e9, 1e9)
)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def try_read_sheet(content):
    with suppress(xlsx.UnreadableWorkbookError):
        return xlsx.read_first_sheet(content, HEADERS[:3])
    return None


@settings(deterministic_settings, max_examples=25)
@given(
    st.lists(cells, min_size=30, max_size=30),
    st.integers(0, 40),
    st.booleans(),
    st.booleans(),
)
def test_cell_values_round_trip(row, row_count, inline, addresses):
    content = build_workbook(
        [HEADERS, *[row] * row_count], inline=inline, addresses=addresses
    )
    sheet = xlsx.read_first_sheet(content, HEADERS[::-1])
    expected = [
        (xlsx.TEXT if isinstance(v, str) else xlsx.NUMBER, str(v))
        for v in reversed(row)
    ]
    assert sheet == (
        [],
        False,
        [(sheet_row, expected) for sheet_row in range(2, row_count + 2)],
    )


def test_byte_corruption_and_truncation_are_detected_or_harmless():
    original_sheet = try_read_sheet(SAMPLE_WORKBOOK)
    for offset, byte in enumerate(SAMPLE_WORKBOOK):
        assert try_read_sheet(SAMPLE_WORKBOOK[:offset]) is None
        for mask in (0x01, 0x08, 0x0C, 0x0E, 0xFF):
            corrupted = (
                SAMPLE_WORKBOOK[:offset]
                + bytes([byte ^ mask])
                + SAMPLE_WORKBOOK[offset + 1 :]
            )
            assert try_read_sheet(corrupted) in (None, original_sheet)


@settings(deterministic_settings, max_examples=1000)
@given(
    st.integers(0, 5),
    st.integers(0, 450),
    st.integers(0, 30),
    st.text('<>/"=-9a', max_size=3),
)
def test_corrupt_xml_in_valid_zip_raises_only_unreadable_workbook_error(
    part_index, start, length, replacement
):
    buffer = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(SAMPLE_WORKBOOK)) as source, zipfile.ZipFile(
        buffer, "w"
    ) as target:
        for index, name in enumerate(source.namelist()):
            xml = source.read(name)
            corrupted = xml[:start] + replacement.encode() + xml[start + length :]
            target.writestr(name, corrupted if index == part_index else xml)
    try_read_sheet(buffer.getvalue())
