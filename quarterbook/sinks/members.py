"""Extract archive members to a directory tree."""

import errno
import hashlib
import uuid
from collections.abc import Iterator, Mapping
from typing import IO

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from quarterbook.sources.archives import (
    archive_folder,
    get_file_entries,
    open_valid_archive,
    select_path_and_content,
    sanitize_member_name,
    with_member_paths,
)
from quarterbook.sources.containers import CHUNK_BYTES, expand_files, file_system
from quarterbook.storage.folders import TempFolder
from quarterbook.storage.workspace import materialize

# Errors caused by an invalid path: the name is too long, or a file and a directory have the same path.
_INVALID_PATH_ERRNOS = (errno.ENAMETOOLONG, errno.EEXIST, errno.ENOTDIR, errno.EISDIR)


def write_members(archives: DataFrame, root: str, only: str | None = None) -> DataFrame:
    """Stream archive members of any size to their ``file_path`` under ``root``, on the executors.

    Returns ``archive_path``, ``file_path``, ``status``, ``size_bytes`` and ``sha256``. An archive that is corrupt, or
    has a member with an invalid target path, produces one row with status ``unreadable``. ``only`` names an array
    column of the file paths to write. Paths cannot escape ``root``, and each file is written atomically,
    so task retries and reruns are idempotent.
    """
    staging_folder = TempFolder(archives.sparkSession, root, "_incoming")
    try:
        filesystem, staging_path = file_system(staging_folder.path)
        root_path = staging_path.rpartition("/")[0]

        def extract_members(
            stream: IO[bytes], folder: str, selected_paths: list[str] | None
        ) -> Iterator[tuple[int, dict]]:
            archive = open_valid_archive(stream)
            members = []
            pending_moves = {}
            for name, entry in get_file_entries(archive).items() if archive else ():
                if selected_paths is None or f"{folder}/{name}" in selected_paths:
                    temp_path = f"{staging_path}/{uuid.uuid4().hex}"
                    pending_moves[temp_path] = (
                        f"{root_path}/{sanitize_member_name(f'{folder}/{name}')}"
                    )
                    with archive.open(entry) as source:
                        members.append(
                            (
                                len(name),
                                {
                                    "member": name,
                                    **_copy_with_checksum(
                                        source, filesystem, temp_path
                                    ),
                                },
                            )
                        )
            yield from (
                members
                if archive and _move_all(filesystem, pending_moves)
                else [(0, {})]
            )

        selected_paths = col(only) if only else lit(None).cast("array<string>")
        arg_columns = archive_folder().alias("folder"), selected_paths.alias("only")
        input_df = archives.select(
            *select_path_and_content(archives).columns, *arg_columns
        )
        extracted_df = expand_files(
            input_df,
            extract_members,
            "member string, size_bytes bigint, sha256 string",
            ["folder", "only"],
        )
        return materialize(with_member_paths(extracted_df))
    finally:
        staging_folder.remove()


def _copy_with_checksum(
    source: IO[bytes], filesystem: fs.FileSystem, path: str
) -> dict:
    digest, size = hashlib.sha256(), 0
    with filesystem.open_output_stream(path) as target:
        while chunk := source.read(CHUNK_BYTES):
            size += target.write(chunk)
            digest.update(chunk)
    return {"size_bytes": size, "sha256": digest.hexdigest()}


def _move_all(filesystem: fs.FileSystem, moves: Mapping[str, str]) -> bool:
    """Move staged files to their targets and return whether that succeeded. Checks for path conflicts before moving."""
    try:
        for folder in {path.rpartition("/")[0] for path in moves.values()}:
            filesystem.create_dir(folder)
        if any(
            info.type == fs.FileType.Directory
            for info in filesystem.get_file_info(list(moves.values()))
        ):
            return False
        for temp_path, path in moves.items():
            filesystem.move(temp_path, path)
    except OSError as error:
        if error.errno not in _INVALID_PATH_ERRNOS:
            raise
        return False
    return True
