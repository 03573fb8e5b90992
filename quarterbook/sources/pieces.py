"""Split delimited files of any size into record-aligned chunks that can be parsed in parallel.

No fields are parsed here. Chunk boundaries are found with the same patterns that ``functions.delimited`` uses for
parsing, so a file produces the same records and malformed lines regardless of how it is split.
"""

import codecs
import re
from collections.abc import Callable, Iterator
from functools import partial
from typing import IO

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, length, lit

from quarterbook.functions import delimited
from quarterbook.operators.sizing import repartition_across_cores, has_few_splits
from quarterbook.sources.containers import CHUNK_BYTES, expand_files

PIECE_BYTES = 8 * 1024 * 1024

# Each chunk carries its file's header (null for an unsplit file) and its first record number. The header is record 0.
PIECE_COLUMNS = "file_bytes binary, header string, first_row long"

# Maps a file's header line to its separator.
SeparatorRule = Callable[[str], str]


def split_files_into_chunks(
    files_df: DataFrame, separator_of: SeparatorRule
) -> DataFrame:
    """Convert files from a table, listing or archive to ``PIECE_COLUMNS`` rows, splitting large files across tasks.

    Files in a table with few input splits are left whole, since ``explode_records`` repartitions all of it anyway.
    """
    if "first_row" in files_df.columns:
        return files_df
    if "location" in files_df.columns:
        return explode_file_chunks(files_df, partial(stream_pieces, separator_of))
    unsplit_df = files_df.withColumns(
        {"header": lit(None).cast("string"), "first_row": lit(0).cast("long")}
    )
    if has_few_splits(files_df):
        return unsplit_df
    is_large = coalesce(length("file_bytes"), lit(0)) > PIECE_BYTES
    return unsplit_df.filter(~is_large).unionByName(
        explode_file_chunks(
            files_df.filter(is_large), partial(stream_pieces, separator_of)
        )
    )


def explode_file_chunks(
    files_df: DataFrame,
    split_file: Callable[[IO[bytes], int], Iterator[tuple[int, dict]]],
) -> DataFrame:
    """Chunk each file with ``split_file`` and repartition. An optional ``piece_bytes`` column sets the chunk size."""
    if "piece_bytes" not in files_df.columns:
        files_df = files_df.withColumn("piece_bytes", lit(PIECE_BYTES))
    chunks_df = expand_files(files_df, split_file, PIECE_COLUMNS, ["piece_bytes"])
    return repartition_across_cores(
        chunks_df, *chunks_df.drop("file_bytes", "header").columns
    )


def stream_pieces(
    separator_of: SeparatorRule, stream: IO[bytes], piece_bytes: int = PIECE_BYTES
) -> Iterator[tuple[int, dict]]:
    """Yield the size and ``PIECE_COLUMNS`` values of each chunk of a file. Always yields at least one chunk.

    A file that needs splitting is read twice, first to detect its encoding, and its chunks are encoded as UTF-8.
    """
    initial_bytes = stream.read(piece_bytes + len(codecs.BOM_UTF8))
    if len(initial_bytes) <= piece_bytes:
        yield len(initial_bytes), {"file_bytes": initial_bytes, "first_row": 0}
        return
    encoding = _detect_encoding(stream)
    text_start = len(codecs.BOM_UTF8) * initial_bytes.startswith(codecs.BOM_UTF8)

    stream.seek(text_start)
    any_separator = "".join(delimited.SEPARATORS)
    first_chunk, _ = next(
        _iter_record_chunks(stream, any_separator, min(piece_bytes, CHUNK_BYTES)),
        (b"", 0),
    )
    if not first_chunk:
        yield 0, {"file_bytes": b"", "first_row": 0}
        return
    header = (
        _compile_pattern(delimited.HEADER_PATTERN, any_separator)
        .match(first_chunk)[1]
        .decode(encoding)
    )

    stream.seek(text_start)
    first_row = 0
    for chunk, record_count in _iter_record_chunks(
        stream, separator_of(header), piece_bytes
    ):
        # Prepend an empty line, which the parser skips, so leading bytes cannot be mistaken for a byte order mark.
        content = b"\n" + chunk.decode(encoding).encode()
        yield len(content), {
            "file_bytes": content,
            "header": header,
            "first_row": first_row,
        }
        first_row += record_count


def _iter_record_chunks(
    stream: IO[bytes], separator: str, size: int
) -> Iterator[tuple[bytes, int]]:
    """Yield record-aligned chunks of about ``size`` bytes, each with its count of records and malformed lines."""
    record_or_line_re = _compile_pattern(
        rf"{delimited.EMPTY_LINES_PATTERN}(?!{delimited.UNTERMINATED_RECORD_PATTERN}){delimited.RECORD_OR_LINE_PATTERN}",
        separator,
    )
    malformed_line_re = _compile_pattern(
        delimited.EMPTY_LINES_PATTERN + delimited.MALFORMED_LINE_PATTERN, separator
    )
    empty_lines_re = _compile_pattern(delimited.EMPTY_LINES_PATTERN, separator)
    buffer = b""
    while lines := _read_lines(stream, size):
        carryover_size = len(buffer)
        buffer = buffer + lines
        end = 0
        record_count = 0
        while not empty_lines_re.fullmatch(buffer, end):
            # An open quote usually closes in the next read. Scan the rest of the stream only if it did not.
            if not (match := record_or_line_re.match(buffer, end)) and (
                end >= carryover_size
                or _quoted_record_terminates(stream, separator, size)
            ):
                break
            end = (match or malformed_line_re.match(buffer, end)).end()
            record_count = record_count + 1
        else:
            end = len(buffer)
        if record_count:
            yield buffer[:end], record_count
        buffer = buffer[end:]
    if buffer:
        remainder_re = _compile_pattern(
            rf"{delimited.EMPTY_LINES_PATTERN}({delimited.RECORD_OR_LINE_PATTERN}|\Z)",
            separator,
        )
        yield buffer, sum(map(bool, remainder_re.findall(buffer)))


def _quoted_record_terminates(stream: IO[bytes], separator: str, size: int) -> bool:
    """Return whether a record with an open quote at the current position ends validly. Restores the stream position."""
    unterminated_re = _compile_pattern(delimited.UNTERMINATED_RECORD_PATTERN, separator)
    record_re = _compile_pattern(rf"{delimited.RECORD_PATTERN}\r?\n", separator)
    position = stream.tell()
    while (lines := _read_lines(stream, size)) and unterminated_re.match(b'"' + lines):
        pass
    stream.seek(position)
    return bool(record_re.match(b'"' + lines))


def _read_lines(stream: IO[bytes], size: int) -> bytes:
    """Read whole lines totaling at least ``size`` bytes, or up to EOF, adding a trailing newline if it is missing."""
    lines = stream.read(size) + stream.readline()
    return lines + b"\n" if lines and not lines.endswith(b"\n") else lines


def _detect_encoding(stream: IO[bytes]) -> str:
    stream.seek(0)
    try:
        for _ in codecs.iterdecode(
            iter(partial(stream.read, CHUNK_BYTES), b""), "utf-8"
        ):
            pass
    except UnicodeDecodeError:
        return "latin-1"
    return "utf-8"


def _compile_pattern(pattern: str, separator: str) -> re.Pattern[bytes]:
    return re.compile(pattern.replace("SEP", separator).encode())
