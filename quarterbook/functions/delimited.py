"""Column expressions for parsing delimited text.

Spark's CSV source supports one dialect per read and binds columns by position, but each statement file
has its own encoding, separator and column order. These expressions take the separator from a column, so a
single query plan parses all files without leaving the JVM.

A field is quoted only if it starts with a double quote, in which case it may contain separators, line breaks
and doubled quotes. Records end in LF or CRLF. The patterns use possessive quantifiers to avoid
backtracking and recursion on long fields.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    decode,
    is_valid_utf8,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    startswith,
    substr,
    when,
)

from quarterbook.functions import ColumnOrName, as_column

# Supported statement separators, in detection order.
SEPARATORS = (";", ",", "\t", "|", ":")

# Placeholders that spreadsheets and data tools write for missing values.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "-NaN",
    "nan",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"

# SEP is the separator placeholder, always inside a character class. The patterns behave the same in Java and Python.
_QUOTED_FIELD_PATTERN = r'(?:"[^"]*+")++'
_FIELD_PATTERN = rf'(?>{_QUOTED_FIELD_PATTERN}|(?!")(?:[^SEP\r\n]++|\r(?!\n))*+)'
RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:[SEP]{_FIELD_PATTERN})*+"
MALFORMED_LINE_PATTERN = r"[^\n]*+\n"
EMPTY_LINES_PATTERN = r"(?:\r?\n)*+"
RECORD_OR_LINE_PATTERN = rf"(?>{RECORD_PATTERN}\r?\n|{MALFORMED_LINE_PATTERN})"
HEADER_PATTERN = rf"\A{EMPTY_LINES_PATTERN}({RECORD_PATTERN}|[^\n]*?)\r?\n"
DELIMITED_FIELD_PATTERN = rf"({_QUOTED_FIELD_PATTERN}(?=[SEP])|[^SEP]*+)[SEP]"

# Matches a partial record whose last quoted field is still open at the end of the text.
UNTERMINATED_RECORD_PATTERN = rf'(?:{_FIELD_PATTERN}[SEP])*+(?:"[^"]*+")*+"[^"]*+(?!")'


def detect_encoding(content: ColumnOrName) -> Column:
    """Return ``UTF-8`` if the entire file is valid UTF-8, otherwise ``ISO-8859-1``."""
    return when(is_valid_utf8(as_column(content).cast("string")), "UTF-8").otherwise(
        "ISO-8859-1"
    )


def decode_text(content: ColumnOrName, encoding: ColumnOrName) -> Column:
    """Decode file content, stripping any byte order mark and appending a newline."""
    content = as_column(content)
    has_bom = startswith(content, lit(_BYTE_ORDER_MARK))
    body = when(has_bom, substr(content, lit(len(_BYTE_ORDER_MARK) + 1))).otherwise(
        content
    )
    text = when(as_column(encoding) == "UTF-8", body.cast("string")).otherwise(
        decode(body, "ISO-8859-1")
    )
    return concat(text, lit("\n"))


def extract_header(text: ColumnOrName) -> Column:
    """Return the first record of ``decode_text`` output for any supported separator, or an empty string if none."""
    return regexp_extract(text, HEADER_PATTERN.replace("SEP", "".join(SEPARATORS)), 1)


def split_blocks(
    text: ColumnOrName, separator: ColumnOrName, records_per_block: int
) -> Column:
    """Split ``decode_text`` output into blocks of ``records_per_block`` records. The last block may be smaller."""
    pattern = rf"\G(?:{EMPTY_LINES_PATTERN}{RECORD_OR_LINE_PATTERN}){{1,{records_per_block}}}+"
    return regexp_extract_all(text, _pattern_for_separator(pattern, separator), 0)


def split_records(text: ColumnOrName, separator: ColumnOrName) -> Column:
    """Split a text or block into records, skipping empty lines.

    A line with malformed quoting becomes its own element, so it cannot consume subsequent records. It keeps its
    trailing newline, which ``is_malformed`` uses to detect it.
    """
    pattern = (
        rf"\G{EMPTY_LINES_PATTERN}({RECORD_PATTERN}(?=\r?\n)|{MALFORMED_LINE_PATTERN})"
    )
    return regexp_extract_all(text, _pattern_for_separator(pattern, separator), 1)


def is_malformed(record: ColumnOrName) -> Column:
    """Check whether a record from ``split_records`` has a quoted field that is not properly closed."""
    return as_column(record).endswith("\n")


def split_fields(record: ColumnOrName, separator: ColumnOrName) -> Column:
    """Split a record into fields, keeping quotes so that ``unquote`` only needs to run on the fields that are used."""
    return regexp_extract_all(
        concat(record, separator),
        _pattern_for_separator(DELIMITED_FIELD_PATTERN, separator),
        1,
    )


def unquote(field: ColumnOrName) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    field = as_column(field)
    inner = substr(field, lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def token_to_null(value: ColumnOrName) -> Column:
    """Convert an unquoted field to null if it is one of ``NULL_TOKENS``."""
    value = as_column(value)
    return when(~value.isin(*NULL_TOKENS), value)


def _pattern_for_separator(pattern: str, separator: ColumnOrName) -> Column:
    return replace(lit(pattern), lit("SEP"), separator)
