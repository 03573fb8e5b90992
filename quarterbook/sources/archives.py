"""Validate and read ZIP archives."""

import zipfile
from collections.abc import Collection, Iterator
from functools import partial
from itertools import accumulate
from typing import IO

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, regexp_replace, when

from quarterbook.sources.containers import CHUNK_BYTES, ZIP_ERRORS, expand_files
from quarterbook.sources.delimited import DELIMITED_SUFFIXES, separator_for
from quarterbook.sources.pieces import PIECE_BYTES, PIECE_COLUMNS, stream_pieces
from quarterbook.sources.workbooks import (
    BLOCK_COLUMNS,
    WORKBOOK_SUFFIXES,
    stream_blocks,
)

# Maximum length of a file or directory name on common file systems.
MAX_NAME_BYTES = 255


def unpack_archives(archives: DataFrame, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Extract archive members into the readers' input format, with ``archive_path``, ``file_path`` and ``status``.

    Members are streamed rather than loaded whole: delimited files produce one row per chunk, and workbooks one per
    block of rows. Any other member, including a nested archive, produces one row without content. An archive that
    cannot be fully extracted produces only one row, with status ``unreadable``, because a partial filing could be
    mistaken for a complete one.
    """
    member_schema = f"member string, {PIECE_COLUMNS}, {BLOCK_COLUMNS}"
    return with_member_paths(
        expand_files(
            select_path_and_content(archives),
            partial(_iter_members, piece_bytes),
            member_schema,
        )
    )


def select_path_and_content(archives: DataFrame) -> DataFrame:
    """Select only the columns needed to open the archives in a table or file listing."""
    return archives.select(
        "archive_path", "location" if "location" in archives.columns else "file_bytes"
    )


def archive_folder() -> Column:
    """Return the extraction directory: the archive path without its extension, so members keep its quarter tag."""
    return regexp_replace("archive_path", r"\.[^./]*+\z", "")


def with_member_paths(members: DataFrame) -> DataFrame:
    """Replace the ``member`` column (null for an unreadable archive) with ``file_path`` and ``status``."""
    return members.select(
        "archive_path",
        concat(archive_folder(), lit("/"), "member").alias("file_path"),
        when(col("member").isNull(), "unreadable")
        .otherwise("extracted")
        .alias("status"),
        *(name for name in members.columns if name not in ("archive_path", "member")),
    )


def sanitize_member_name(name: str) -> str:
    """Return a relative path without empty, ``.`` or ``..`` segments, to prevent path traversal."""
    return "/".join(
        segment for segment in name.split("/") if segment not in ("", ".", "..")
    )


def open_valid_archive(stream: IO[bytes]) -> zipfile.ZipFile | None:
    """Open an archive, or return None if it cannot be fully extracted to a directory tree.

    Validating up front lets callers process members one at a time.
    """
    try:
        archive = zipfile.ZipFile(stream)
        for entry in archive.infolist():
            with archive.open(entry) as member:
                while member.read(CHUNK_BYTES):
                    pass
    except ZIP_ERRORS:
        return None
    return archive if _is_valid_file_tree(get_file_entries(archive)) else None


def get_file_entries(archive: zipfile.ZipFile) -> dict[str, zipfile.ZipInfo]:
    """Return an archive's file entries keyed by ``sanitize_member_name``, keeping the last of any duplicates."""
    return {
        sanitize_member_name(entry.filename): entry
        for entry in archive.infolist()
        if not entry.filename.endswith("/")
    }


def _is_valid_file_tree(names: Collection[str]) -> bool:
    """Check that no path segment is empty or too long, and that no file path is also a directory."""
    split_paths = [name.split("/") for name in names]
    folders = {
        folder
        for segments in split_paths
        for folder in accumulate(segments[:-1], "{}/{}".format)
    }
    segment_lengths = (
        len(segment.encode()) for segments in split_paths for segment in segments
    )
    return folders.isdisjoint(names) and all(
        0 < length <= MAX_NAME_BYTES for length in segment_lengths
    )


def _iter_members(piece_bytes: int, stream: IO[bytes]) -> Iterator[tuple[int, dict]]:
    archive = open_valid_archive(stream)
    if archive is None:
        yield 0, {}
        return
    for name, entry in get_file_entries(archive).items():
        suffix = name.rpartition(".")[2].lower() if "." in name else None
        with archive.open(entry) as member:
            chunks = [(0, {})]
            if suffix in DELIMITED_SUFFIXES:
                chunks = stream_pieces(separator_for, member, piece_bytes)
            elif suffix in WORKBOOK_SUFFIXES:
                chunks = stream_blocks(member)
            yield from (
                (size + len(name), {"member": name, **chunk}) for size, chunk in chunks
            )
