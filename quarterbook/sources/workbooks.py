"""Read XLSX statements. Python only extracts the raw cell values; column mapping and parsing run in Spark."""

import posixpath
import string
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from decimal import Decimal
from itertools import batched, chain
from typing import IO
from xml.etree import ElementTree

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_position,
    coalesce,
    col,
    get,
    lit,
    reverse,
    size,
    transform,
    when,
)

from quarterbook.functions.claims import COLUMN_ROLES, heading_role
from quarterbook.functions.money import parse_grouped_amount, parse_number
from quarterbook.functions.text import normalize_key
from quarterbook.sources.containers import CONTENT_COLUMNS, ZIP_ERRORS, expand_files

WORKBOOK_SUFFIXES = ("xlsx",)

# Sheets are passed to Spark in blocks of this many rows, each carrying the sheet's headers.
BLOCK_ROWS = 2_000

# Workbooks with up to this many cells are buffered until fully validated. Larger ones are read twice instead.
HELD_CELLS = 50_000

BLOCK_COLUMNS = """
    sheet_name string, block_no int, headings array<string>,
    rows array<struct<row_no: int, cells: array<string>, numeric: array<boolean>>>
"""
_WORKBOOK_ERRORS = (*ZIP_ERRORS, ElementTree.ParseError, LookupError, ArithmeticError)
_NO_CELL = (None, False)
_MAX_COLUMNS = 16_384
_BYTES_PER_CELL = 128
_XML_BYTES = 64 * 1024


def scan_workbooks(
    files_df: DataFrame, required: Sequence[str] = COLUMN_ROLES, last_match: bool = True
) -> DataFrame:
    """Parse ledger lines from every sheet whose header row has a column for each ``required`` role.

    The content columns are replaced by ``sheet_name``, ``row_no``, ``reg_ans``, ``descricao``, ``valor`` and
    ``problem``. If several columns match a role, the last is used (the first if ``last_match`` is false). Rows
    missing a description, or an id when one is required, are treated as headings or totals and dropped.
    """
    passthrough_columns = [
        name for name in files_df.columns if name not in CONTENT_COLUMNS
    ]
    roles = transform(transform("headings", normalize_key), heading_role)
    blocks_df = (
        files_df
        if "block_no" in files_df.columns
        else expand_files(files_df, stream_blocks, BLOCK_COLUMNS)
    )
    with_roles_df = blocks_df.withColumn("roles", roles)
    problem = (
        when(col("sheet_name").isNull(), "unreadable")
        .when(size("headings") == 0, "empty")
        .when(size(array_except(lit(list(required)), "roles")) > 0, "missing_columns")
    )
    validated_df = with_roles_df.withColumns(
        {
            "problem": problem,
            **{role: _column_index_for_role(role, last_match) for role in COLUMN_ROLES},
        }
    )
    rows_df = validated_df.filter("problem IS NULL OR block_no = 0").selectExpr(
        "*", "inline_outer(IF(problem IS NULL, rows, NULL))"
    )
    raw_amount = get("cells", "amount")
    parsed_amount = when(get("numeric", "amount"), parse_number(raw_amount)).otherwise(
        parse_grouped_amount(raw_amount)
    )
    lines_df = rows_df.select(
        *passthrough_columns,
        "sheet_name",
        "row_no",
        get("cells", "id").alias("reg_ans"),
        get("cells", "description").alias("descricao"),
        coalesce(parsed_amount, lit(0)).alias("valor"),
        "problem",
    )
    has_required_fields = col("descricao").isNotNull() & (
        col("reg_ans").isNotNull() | lit("id" not in required)
    )
    return lines_df.filter(has_required_fields | col("problem").isNotNull())


def stream_blocks(stream: IO[bytes]) -> Iterator[tuple[int, dict]]:
    """Yield each block's estimated size and ``BLOCK_COLUMNS`` values.

    If any part of the workbook is unreadable, yield only a placeholder block with no sheet name.
    """
    buffered_blocks, total_bytes = [], 0
    try:
        workbook = zipfile.ZipFile(stream)
        for block in _blocks(workbook):
            total_bytes += block[0]
            buffered_blocks = (
                [*buffered_blocks, block]
                if total_bytes <= HELD_CELLS * _BYTES_PER_CELL
                else None
            )
    except _WORKBOOK_ERRORS:
        buffered_blocks = []
    yield from (
        _blocks(workbook)
        if buffered_blocks is None
        else buffered_blocks or [(0, {"block_no": 0})]
    )


def _column_index_for_role(role: str, last_match: bool) -> Column:
    """Return the index of the column matching ``role``, or an out-of-range index if there is none."""
    if last_match:
        return (size("roles") - array_position(reverse("roles"), role)).cast("int")
    return (array_position("roles", role) - 1).cast("int")


def _blocks(workbook: zipfile.ZipFile) -> Iterator[tuple[int, dict]]:
    sheet_parts, shared_strings = {}, []
    for relationship in _iter_elements(
        workbook, "xl/_rels/workbook.xml.rels", "Relationship"
    ):
        part = posixpath.normpath(
            posixpath.join("/xl", relationship.attrib["Target"])
        ).lstrip("/")
        if relationship.attrib["Type"].endswith("/worksheet"):
            sheet_parts[relationship.attrib["Id"]] = part
        elif relationship.attrib["Type"].endswith("/sharedStrings"):
            shared_strings = [
                _extract_text(item) for item in _iter_elements(workbook, part, "si")
            ]

    for sheet in _iter_elements(workbook, "xl/workbook.xml", "sheet"):
        relationship_id = next(
            (value for name, value in sheet.items() if name.endswith("}id")), None
        )
        if relationship_id in sheet_parts:
            headers, rows = _read_sheet(
                workbook, sheet_parts[relationship_id], shared_strings
            )
            blocks = batched(rows, BLOCK_ROWS)
            for block_no, block in enumerate(chain([next(blocks, ())], blocks)):
                values = dict(
                    sheet_name=sheet.attrib["name"],
                    block_no=block_no,
                    headings=headers,
                    rows=block,
                )
                yield (len(block) + 1) * (len(headers) + 1) * _BYTES_PER_CELL, values


def _read_sheet(
    workbook: zipfile.ZipFile, part: str, shared_strings: list[str]
) -> tuple[list, Iterator[tuple]]:
    """Return the headers in row 1 and an iterator over the data rows, with cells aligned to those headers."""
    rows = _iter_numbered_rows(workbook, part, shared_strings)
    header_cells = next((cells for row_no, cells in rows if row_no == 1), {})
    column_indices = range(max(header_cells, default=-1) + 1)
    data_rows = (
        (row_no, *zip(*(cells.get(index, _NO_CELL) for index in column_indices)))
        for row_no, cells in rows
        if column_indices
    )
    return [header_cells.get(index, _NO_CELL)[0] for index in column_indices], data_rows


def _iter_numbered_rows(
    workbook: zipfile.ZipFile, part: str, shared_strings: list[str]
) -> Iterator[tuple[int, dict]]:
    """Yield each row's number and non-empty cells. Rows and cells may omit their ``r`` (reference) attribute."""
    row_no = 0
    for row in _iter_elements(workbook, part, "row"):
        row_no = int(row.get("r", row_no + 1))
        if not 0 < row_no < 2**31:
            raise ValueError(f"not a row: {row_no}")
        yield row_no, _read_non_empty_cells(row, shared_strings)


def _read_non_empty_cells(
    row: ElementTree.Element, shared_strings: list[str]
) -> dict[int, tuple[str, bool]]:
    cells = {}
    column_index = -1
    namespace = _namespace(row)
    for cell in row.findall(f"{namespace}c"):
        letters = cell.get("r", "").rstrip(string.digits)
        column_index = (
            _column_letters_to_index(letters) if letters else column_index + 1
        )
        if (value := _cell_value(cell, namespace, shared_strings)) != _NO_CELL:
            cells[column_index] = value
    return cells


def _iter_elements(
    workbook: zipfile.ZipFile, part: str, name: str
) -> Iterator[ElementTree.Element]:
    """Stream the elements with the given local name from an XML part, freeing each after use."""
    builder = ElementTree.TreeBuilder()
    root = builder.start("", {})
    parser = ElementTree.XMLParser(target=builder)
    with workbook.open(part) as stream:
        while chunk := stream.read(_XML_BYTES):
            # At every level, all children but the last are fully parsed and can be removed from the tree.
            parent = root
            while len(parent) and not _has_local_name(parent, name):
                yield from _find_elements(parent[:-1], name)
                del parent[:-1]
                parent = parent[-1]
            parser.feed(chunk)
    parser.close()
    yield from _find_elements(root, name)


def _find_elements(
    elements: Iterable[ElementTree.Element], name: str
) -> Iterator[ElementTree.Element]:
    for element in elements:
        yield from (
            [element]
            if _has_local_name(element, name)
            else _find_elements(element, name)
        )


def _has_local_name(element: ElementTree.Element, name: str) -> bool:
    return element.tag.rpartition("}")[2] == name


def _namespace(element: ElementTree.Element) -> str:
    """Return the tag's ``{namespace}`` prefix. Searching with it is much faster than using a wildcard."""
    return element.tag[: element.tag.find("}") + 1]


def _column_letters_to_index(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + string.ascii_uppercase.index(letter) + 1
    if number > _MAX_COLUMNS:
        raise ValueError(f"not a column: {letters}")
    return number - 1


def _extract_text(string_item: ElementTree.Element) -> str:
    """Return the plain or rich text of a string item, excluding any phonetic hints."""
    namespace = _namespace(string_item)
    return "".join(
        [
            run.findtext(f"{namespace}t", "")
            for run in (string_item, *string_item.findall(f"{namespace}r"))
        ]
    )


def _cell_value(
    cell: ElementTree.Element, namespace: str, shared_strings: list[str]
) -> tuple[str | None, bool]:
    """Return a cell's text and whether it is numeric. Formula cells return their cached result."""
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        string_item = cell.find(f"{namespace}is")
        return _NO_CELL if string_item is None else (_extract_text(string_item), False)
    raw_value = cell.findtext(f"{namespace}v")
    if not raw_value:
        return _NO_CELL
    if cell_type == "s":
        return shared_strings[int(raw_value)], False
    if cell_type == "b":
        return str(raw_value == "1"), False
    if cell_type != "n":
        return raw_value, False
    number = Decimal(raw_value)
    is_integer = (
        number.is_finite()
        and number.adjusted() < 30
        and number == number.to_integral_value()
    )
    return str(int(number)) if is_integer else raw_value, True
