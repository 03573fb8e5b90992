"""Incrementally maintained streaming tables with exactly-once semantics.

Filings can arrive years late, so no watermark could safely evict streaming state. The output table holds the
state instead. Each micro-batch is reduced independently and committed as one version, so the write cost scales
with the batch size rather than the table size. Versions are merged on read. Once the accumulated changes are
as large as the last snapshot, the table is compacted into a new one, which bounds read and write amplification.

Each version has a commit marker with its query ID and batch ID. A committed batch that is replayed after a
crash is skipped, and a partially written batch is never visible to readers.
"""

from collections.abc import Callable, Mapping
from functools import partial, reduce
from itertools import takewhile
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quarterbook.operators.sizing import get_scan_sizes
from quarterbook.storage.folders import Folder, escape_glob
from quarterbook.storage.versions import Version, VersionedFolder, read_parquet
from quarterbook.storage.workspace import run_concurrently, staging

Transform = Callable[[DataFrame], DataFrame]

# Maximum number of delta versions to merge on read. Reaching it forces compaction regardless of their size.
MAX_UNFOLDED = 100


class AppendOnlyTables:
    """Append-only output tables under ``root``, written from each micro-batch of ``source``.

    ``prepare`` is applied to each batch, and each transform in ``outputs`` selects its rows from the result. With
    multiple outputs, ``prepare`` should end in ``materialize``; the materialized table is deleted after the batch.
    """

    def __init__(
        self,
        source: DataFrame,
        root: str,
        prepare: Transform,
        outputs: Mapping[str, Transform],
    ):
        self._spark = source.sparkSession
        self._source = source
        self._root = root
        self._folder = VersionedFolder(self._spark, root)
        self._prepare = prepare
        self._outputs = outputs

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the stream, triggering every ``interval`` (e.g. ``5 minutes``) or with ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._source.writeStream.option(
            "checkpointLocation", f"{self._root}/_checkpoint"
        )
        return writer.trigger(**trigger).foreachBatch(self.apply_batch).start()

    def catch_up(self) -> Self:
        """Process all available data, then stop."""
        self.start().awaitTermination()
        return self

    def appended(self, output: str) -> DataFrame:
        """Return all rows committed to the given output."""
        return self._read(output, self._folder.versions(output))

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Atomically commit all outputs of a micro-batch, skipping it if it is already committed."""
        query_id = self._spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        marker, previous_marker = (
            f"_batch-{query_id}-{number}" for number in (batch_id, batch_id - 1)
        )
        latest = self._folder.latest()
        if latest and Folder(self._spark, latest.path).has(marker):
            return
        is_next_batch = (
            Folder(self._spark, latest.path).has(previous_marker)
            if latest
            else batch_id == 0
        )
        if not is_next_batch:
            raise RuntimeError(
                f"the versions in {self._root} are not those of this stream's checkpoint"
            )

        with staging(self._spark), self._folder.publish() as path:
            output_dfs = self._parts(self._prepare(batch_df)).items()
            run_concurrently(
                self._spark,
                *(
                    partial(df.write.parquet, f"{path}/{name}")
                    for name, df in output_dfs
                ),
            )
            Folder(self._spark, path).write_text(marker, "")

    def _parts(self, prepared_df: DataFrame) -> dict[str, DataFrame]:
        return {
            name: transform(prepared_df) for name, transform in self._outputs.items()
        }

    def _read(self, output: str, versions: list[Version]) -> DataFrame:
        if versions:
            return self._spark.read.parquet(
                *(escape_glob(f"{version.path}/{output}") for version in versions)
            )
        return self._outputs[output](
            self._prepare(read_parquet(self._spark, self._source.schema))
        )


class IncrementalTable(AppendOnlyTables):
    """A keyed merge-on-read table, seeded with ``initial`` and updated from the ``changes`` output.

    ``reduce_by_key`` reduces rows to one per key. It must be commutative and associative, like sum or max,
    so that the result is independent of arrival order and batch boundaries.
    """

    def __init__(
        self,
        source: DataFrame,
        root: str,
        prepare: Transform,
        outputs: Mapping[str, Transform],
        reduce_by_key: Transform,
        initial: DataFrame | None = None,
    ):
        super().__init__(source, root, prepare, outputs)
        self._fold = reduce_by_key
        self._initial = [] if initial is None else [initial]

    def current(self) -> DataFrame:
        """Return the table as of the last committed batch."""
        dfs = self._pieces(*self._live_versions()) or [self._read("changes", [])]
        return (
            dfs[0] if len(dfs) == 1 else self._fold(reduce(DataFrame.unionByName, dfs))
        )

    def superseded(self) -> list[str]:
        """Return the snapshot and delta paths compacted into the latest snapshot, which new reads no longer need."""
        latest = self._folder.latest("snapshot")
        written = (
            (version, name)
            for name in ("snapshot", "changes")
            for version in self._folder.versions(name)
        )
        return sorted(
            f"{version.path}/{name}" for version, name in written if version < latest
        )

    def _parts(self, prepared_df: DataFrame) -> dict[str, DataFrame]:
        output_dfs = super()._parts(prepared_df)
        changes_df = output_dfs.pop("changes")
        snapshot, deltas = self._live_versions()
        existing_dfs = self._pieces(snapshot, deltas)
        sizes = [sum(get_scan_sizes(df)) for df in existing_dfs]
        if snapshot and len(deltas) < MAX_UNFOLDED and sum(sizes[1:]) < sizes[0]:
            return {"changes": self._fold(changes_df), **output_dfs}
        return {
            "snapshot": self._fold(
                reduce(DataFrame.unionByName, existing_dfs, changes_df)
            ),
            **output_dfs,
        }

    def _live_versions(self) -> tuple[Version | None, list[Version]]:
        """Return the latest snapshot and the delta versions committed after it."""
        snapshot = self._folder.latest("snapshot")
        if snapshot is None:
            return None, []
        return snapshot, list(
            takewhile(
                lambda version: version > snapshot, self._folder.newest_first("changes")
            )
        )

    def _pieces(
        self, snapshot: Version | None, deltas: list[Version]
    ) -> list[DataFrame]:
        if snapshot is None:
            return self._initial
        return [
            self._read("snapshot", [snapshot]),
            *([self._read("changes", deltas)] if deltas else []),
        ]
