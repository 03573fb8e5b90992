"""Versioned Parquet warehouse of operators, their quarterly expenses and their summaries."""

from collections import defaultdict
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from quarterbook import schemas
from quarterbook.storage.folders import Folder, escape_glob
from quarterbook.storage.versions import VersionedFolder, read_parquet

SCHEMAS = {
    "operators": schemas.OPERATORS_SCHEMA,
    "expenses": schemas.EXPENSES_SCHEMA,
    "summaries": schemas.SUMMARIES_SCHEMA,
}
KEYS = {
    "operators": schemas.OPERATOR_KEY,
    "expenses": schemas.EXPENSE_KEY,
    "summaries": schemas.SUMMARY_KEY,
}


class _TableSnapshot(NamedTuple):
    table_path: str
    path: str


class Warehouse:
    """The three warehouse tables under ``root``. Each load adds a version with the tables or partitions it changed.

    The files also store each row's load ``outcome``, a column that ``read`` omits.
    A table that no load has written yet falls back to its DataFrame in ``initial``, or is empty if it has none.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        initial: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = root
        self.folder = VersionedFolder(spark, root)
        self._initial = dict(initial or {})

    def holds(self, table: str) -> bool:
        """Return whether a committed load has written the table."""
        return self.folder.latest(table) is not None

    def unwritten(self) -> list[str]:
        """Return the tables in ``initial`` that no load has written yet."""
        return [table for table in self._initial if not self.holds(table)]

    def read(self, table: str) -> DataFrame:
        """Read the current rows of ``operators``, ``expenses`` or ``summaries``."""
        schema = SCHEMAS[table]
        paths_by_base = defaultdict(list)
        for snapshots in self._copies(table):
            paths_by_base[snapshots[-1].table_path].append(
                escape_glob(snapshots[-1].path)
            )
        if not paths_by_base and table in self._initial:
            return self._initial[table].select(*schema.names)
        snapshot_dfs = [
            self.spark.read.schema(schema)
            .option("basePath", base)
            .parquet(*paths_by_base[base])
            for base in paths_by_base
        ]
        return reduce(
            DataFrame.unionByName, snapshot_dfs, read_parquet(self.spark, schema)
        )

    def superseded(self) -> list[str]:
        """Return the folders replaced by later loads. They are no longer read once in-flight reports finish."""
        return sorted(
            snapshot.path
            for table in SCHEMAS
            for snapshots in self._copies(table)
            for snapshot in snapshots[:-1]
        )

    def _copies(self, table: str) -> list[list[_TableSnapshot]]:
        """Return the snapshots of each table partition, oldest first. An unpartitioned table counts as one partition.

        Expenses are partitioned by period, and a load rewrites only the periods it affects.
        """
        snapshots_by_partition = defaultdict(list)
        for version in self.folder.versions(table):
            table_path = f"{version.path}/{table}"
            for partition in (
                Folder(self.spark, table_path).glob("ano=*/trimestre=*")
                if table == "expenses"
                else [""]
            ):
                snapshots_by_partition[partition].append(
                    _TableSnapshot(table_path, f"{table_path}/{partition}".rstrip("/"))
                )
        return list(snapshots_by_partition.values())
