"""A minimal .xlsx writer for building synthetic test workbooks."""

import io
import zipfile
from typing import NamedTuple
from xml.sax.saxutils import escape

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


class RawCell(NamedTuple):
    """A cell specified by its type and inner XML."""

    kind: str
    xml: str


def build_workbook(rows, uses_1904=False, inline=False, addresses=True):
    """Return workbook bytes with ``rows`` on the first sheet, stored second in the archive."""
    shared_strings = []

    def render_cell(address, value):
        if isinstance(value, str):
            text = f"<t>{escape(value, {chr(13): '&#13;'})}</t>"
            shared_strings.append(f"<si>{text}</si>")
            index = f"<v>{len(shared_strings) - 1}</v>"
            value = (
                RawCell("inlineStr", f"<is>{text}</is>")
                if inline
                else RawCell("s", index)
            )
        elif not isinstance(value, RawCell):
            value = RawCell("n", f"<v>{value}</v>")
        return f'<c{render_address(address)} t="{value.kind}">{value.xml}</c>'

    def render_address(address):
        return f' r="{address}"' if addresses else ""

    def render_row(number, values):
        letters = [
            first + second for first in ("", "A") for second in map(chr, range(65, 91))
        ]
        cells = (
            render_cell(f"{letters[i]}{number}", v)
            for i, v in enumerate(values)
            if v is not None
        )
        return f"<row{render_address(number)}>{''.join(cells)}</row>"

    rows_xml = "".join(
        render_row(number, values) for number, values in enumerate(rows, 1) if values
    )
    parts = {
        "_rels/.rels": _build_relationships_xml(
            book=("officeDocument", "xl/workbook.xml")
        ),
        "xl/workbook.xml": (
            f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><workbookPr date1904="{int(uses_1904)}"/><sheets>'
            '<sheet sheetId="2" r:id="data"/><sheet sheetId="1" r:id="notes"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            notes=("worksheet", "worksheets/sheet1.xml"),
            data=("worksheet", "/xl/worksheets/sheet2.xml"),
            texts=("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": f"<worksheet {_MAIN_XMLNS}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{''.join(shared_strings)}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in parts.items():
            archive.writestr(zipfile.ZipInfo(name), content)
    return buffer.getvalue()


def _build_relationships_xml(**relationships):
    elements = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in relationships.items()
    )
    return f"<Relationships>{elements}</Relationships>"
