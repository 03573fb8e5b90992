"""Materialize intermediate results and run Spark actions concurrently.

All intermediate data is written to the shared folder set by ``spark.checkpoint.dir``, so results that
downstream steps depend on survive executor loss.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from quarterbook.storage.folders import (
    Folder,
    ManagedCheckpoint,
    TempFolder,
    escape_glob,
)

# By default Parquet checks the row group size every 100 rows, and 100 whole files may not fit in memory.
BINARY_FILE_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "8",
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
}

# No _SUCCESS marker is needed: an intermediate table is read only by its writer, which knows when it is complete.
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


class _StagingContext(NamedTuple):
    folder: TempFolder
    clean_up: ExitStack


_staging: ContextVar[_StagingContext | None] = ContextVar("staging", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. In local mode, defaults to a temp folder that is deleted on exit."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        temp_folder = TempFolder(spark, tempfile.gettempdir(), "quarterbook")
        temp_folder.remove_at_exit()
        folder = temp_folder.path
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a unique output path under the shared folder."""
    return output_dir or f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"


@contextmanager
def staging(spark: SparkSession, owner: str = "job") -> Iterator[None]:
    """On exit, delete everything that ``materialize`` and ``checkpoint`` wrote inside the block."""
    with ExitStack() as cleanup_stack:
        folder = TempFolder(spark, get_shared_folder(spark), f"staging-{owner}")
        cleanup_stack.callback(folder.remove)
        cleanup_stack.callback(
            _staging.reset, _staging.set(_StagingContext(folder, cleanup_stack))
        )
        yield


def list_staging_folders(spark: SparkSession, owner: str) -> list[str]:
    """Return the folders of ``owner``'s ``staging`` blocks that have not been cleaned up."""
    shared_folder = Folder(spark, get_shared_folder(spark))
    return [
        f"{shared_folder.path}/{name}"
        for name in shared_folder.glob(f"staging-{escape_glob(owner)}-*")
    ]


def materialize(
    rows: DataFrame, *partition_by: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and return a DataFrame that reads it.

    Use this for branching or iterative plans. Unlike a checkpoint, the table supports column pruning and gives
    the optimizer accurate size statistics. It is kept until the enclosing ``staging`` block or the application ends.
    ``options`` are passed to the writer; if omitted, binary columns are assumed to contain whole files.
    """
    spark = rows.sparkSession
    if staging_context := _staging.get():
        folder = staging_context.folder
    else:
        folder = TempFolder(spark, get_shared_folder(spark), "staging")
        folder.remove_at_exit()
    path = f"{folder.path}/{uuid.uuid4().hex}"
    if options is None:
        options = (
            BINARY_FILE_WRITE_OPTIONS
            if any(dtype == "binary" for _, dtype in rows.dtypes)
            else {}
        )
    rows.write.options(**options, **_NO_SUCCESS_MARKER_OPTIONS).parquet(
        path, partitionBy=list(partition_by) or None
    )
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``, preserving partitioning and ordering. It has the same lifetime as a materialized table."""
    get_shared_folder(rows.sparkSession)
    managed_checkpoint = ManagedCheckpoint(rows)
    if staging_context := _staging.get():
        staging_context.clean_up.callback(managed_checkpoint.remove)
    else:
        managed_checkpoint.remove_at_exit()
    return managed_checkpoint.rows


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle.

    Returns the results in input order. Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
