"""Builders for small ZIP archives and XLSX workbooks. All content is synthetic test data."""

import io
import warnings
import zipfile
from collections.abc import Iterable
from xml.sax.saxutils import escape

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_zip(
    members: Iterable[tuple[str, bytes | str]], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def make_sheet_xml(rows: Iterable[Iterable]) -> str:
    """Render rows of inline strings and numbers as worksheet XML, omitting cells that are ``None``."""

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    return "".join(
        f'<row r="{row_num}">{"".join(render_cell(f"{col}{row_num}", value) for col, value in zip("ABCDEFG", row))}</row>'
        for row_num, row in enumerate(rows, 1)
    )


def workbook(sheets: dict[str, str], shared_strings: str = "") -> bytes:
    """Build an XLSX workbook from a mapping of sheet name to row XML."""
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="s{index}"/>' for index, name in enumerate(sheets)
    )
    relationships_xml = "".join(
        f'<Relationship Id="s{index}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="/xl/sheets/{index}.xml"/>'
        for index in range(len(sheets))
    )
    relationships_xml += f'<Relationship Id="t" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="strings.xml"/>'
    parts = {
        "xl/workbook.xml": f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f"<Relationships>{relationships_xml}</Relationships>",
        "xl/strings.xml": f"<sst {_SPREADSHEET_XMLNS}>{shared_strings}</sst>",
    }
    for index, rows_xml in enumerate(sheets.values()):
        parts[f"xl/sheets/{index}.xml"] = (
            f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
    return make_zip(parts.items())
