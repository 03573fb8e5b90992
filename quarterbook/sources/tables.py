"""Read input tables by name, using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.schemas import TABLE_SCHEMAS
from quarterbook.storage.folders import Folder, escape_glob
from quarterbook.storage.warehouse import Warehouse

FILES_PER_BATCH = 10_000

_WAREHOUSE_PREFIX = "stored_"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``name.parquet``, a file or a folder, from ``data_dir``.

    If loads have been published to ``data_dir``, the ``stored_`` tables are read from that warehouse instead,
    so any report can run against it.
    """
    if name.startswith(_WAREHOUSE_PREFIX):
        warehouse = Warehouse(spark, data_dir)
        table = name.removeprefix(_WAREHOUSE_PREFIX)
        if warehouse.folder.latest() and (
            warehouse.holds(table) or not _has_file(spark, data_dir, name)
        ):
            return warehouse.read(table)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        f"{escape_glob(str(data_dir))}/{name}.parquet"
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read each named table with ``read_table``."""
    return [read_table(spark, data_dir, name) for name in names]


def existing_stored_tables(
    spark: SparkSession, data_dir: str, *tables: str
) -> dict[str, DataFrame]:
    """Return the warehouse ``tables`` that exist in ``data_dir``, as ``stored_`` files or from previous loads."""
    return {
        table: read_table(spark, data_dir, _WAREHOUSE_PREFIX + table)
        for table in tables
        if _has_file(spark, data_dir, _WAREHOUSE_PREFIX + table)
        or Warehouse(spark, data_dir).holds(table)
    }


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read ``name.parquet`` as a stream; if it is a folder, files added later are picked up too."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The streaming file source rejects a single-file path but accepts a glob that matches it.
    return reader.parquet(f"{escape_glob(str(data_dir))}/{{{name}.parquet}}")


def _has_file(spark: SparkSession, data_dir: str, name: str) -> bool:
    return Folder(spark, data_dir).has(f"{name}.parquet")
