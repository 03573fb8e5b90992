"""Test that streaming results match batch results regardless of arrival order, batch boundaries and restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quarterbook.jobs.reports import publish_table
from quarterbook.queries import streams, streams_sql
from quarterbook.queries.loading_sql import EXPENSE_CTES
from quarterbook.schemas import TABLE_SCHEMAS
from quarterbook.sources.tables import read_table, stream_table
from quarterbook.streaming import ledger, tables, warehouse
from tests import brute_force as plain
from tests.support import assert_same_rows, run_sql, read_stored_rows


class StreamSimulator:
    """Simulate a file stream by writing one table to a data directory in chunks, last chunk first."""

    def __init__(self, source: str, data_dir: Path, name: str, pieces: int):
        self.data_dir = str(data_dir)
        self._inbox = data_dir / f"{name}.parquet"
        self._inbox.mkdir(parents=True)
        for static_table in TABLE_SCHEMAS.keys() - {name}:
            (data_dir / f"{static_table}.parquet").symlink_to(
                f"{source}/{static_table}.parquet"
            )
        rows = pq.read_table(f"{source}/{name}.parquet")
        chunk_size = len(rows) // pieces + 1
        self._waiting = [
            rows.slice(start, chunk_size) for start in range(0, len(rows), chunk_size)
        ]

    def deliver(self, num_chunks: int) -> None:
        for _ in range(num_chunks):
            pq.write_table(
                self._waiting.pop(), self._inbox / f"piece-{len(self._waiting)}.parquet"
            )


@pytest.mark.parametrize(
    ("name", "source"),
    [
        ("stream_latest_balances", "ledger_lines"),
        ("stream_late_filings", "ledger_lines"),
        ("stream_validate_enrich", "staged_expenses"),
        ("stream_expense_upserts", "staged_expenses"),
        ("stream_operator_upserts", "registry_rows"),
    ],
)
def test_restarted_stream_with_out_of_order_input_matches_batch_result(
    spark, rough_dir, tmp_path, name, source
):
    simulator = StreamSimulator(rough_dir, tmp_path / "data", source, pieces=2)
    for num_chunks in (0, 1, 1):
        simulator.deliver(num_chunks)
        result_df = getattr(streams, name)(
            spark, simulator.data_dir, str(tmp_path / "out")
        )
    assert_same_rows(
        result_df, run_sql(rough_dir, getattr(streams_sql, name.upper()))[1]
    )


def test_batch_replay_after_crash_is_idempotent(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_UNFOLDED", 2)
    simulator = StreamSimulator(sample_dir, tmp_path / "data", "ledger_lines", pieces=5)
    simulator.deliver(5)

    def build_totals_table() -> tables.IncrementalTable:
        return ledger.claims_totals(
            stream_table(spark, simulator.data_dir, "ledger_lines", 1),
            str(tmp_path / "out"),
        )

    def crash_after_publishing(batch_df, batch_id):
        tables.IncrementalTable.apply_batch(crashing_table, batch_df, batch_id)
        if batch_id == 1:
            raise ConnectionError("made-up crash before the batch is acknowledged")

    crashing_table = build_totals_table()
    monkeypatch.setattr(crashing_table, "apply_batch", crash_after_publishing)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        crashing_table.catch_up()
    assert_same_rows(
        build_totals_table().catch_up().current(),
        run_sql(sample_dir, streams_sql.STREAM_CLAIMS_TOTALS)[1],
    )
    snapshots, changes = (
        sorted(tmp_path.glob(f"out/*/{subdir}")) for subdir in ("snapshot", "changes")
    )
    assert len(snapshots) >= 2 and len(changes) >= 2
    assert build_totals_table().superseded() == sorted(
        f"file:{path}" for path in snapshots + changes if path < snapshots[-1]
    )


def test_stream_rejects_output_dir_used_by_another_writer(spark, sample_dir, tmp_path):
    publish_table(spark.range(1), str(tmp_path))
    with pytest.raises(StreamingQueryException, match="not those of this stream"):
        streams.stream_claims_totals(spark, sample_dir, str(tmp_path))


def test_archives_are_ingested_exactly_once_across_restarts_or_quarantined(
    spark, sample_dir, tmp_path
):
    simulator = StreamSimulator(
        sample_dir, tmp_path / "data", "ledger_archives", pieces=2
    )
    for _ in range(2):
        simulator.deliver(1)
        archives_df = stream_table(spark, simulator.data_dir, "ledger_archives")
        totals_table = ledger.archive_totals(
            archives_df, str(tmp_path / "out")
        ).catch_up()
    assert_same_rows(
        totals_table.current(), streams.stream_archive_ingest(spark, sample_dir)
    )
    archive_rows = read_stored_rows(sample_dir, "ledger_archives")
    unreadable = [
        (row["archive_path"], "unreadable")
        for row in archive_rows
        if plain.members("", row["file_bytes"]) is None
    ]
    assert unreadable
    assert_same_rows(totals_table.appended("quarantine"), unreadable)


def test_invalid_and_orphan_expenses_are_quarantined(spark, sample_dir, tmp_path):
    stored_df, operators_df = (
        read_table(spark, sample_dir, name)
        for name in ("stored_expenses", "stored_operators")
    )
    staged_df = stream_table(spark, sample_dir, "staged_expenses")
    quarantine_df = (
        warehouse.expense_upserts(staged_df, stored_df, operators_df, str(tmp_path))
        .catch_up()
        .appended("quarantine")
    )
    expected_sql = f"""
        WITH {EXPENSE_CTES}
        SELECT s.*, coalesce(reason, 'orphan') FROM staged_expenses s JOIN clean_expenses c USING (row_seq)
        WHERE reason IS NOT NULL OR c.cnpj NOT IN (SELECT cnpj FROM stored_operators)
    """
    assert_same_rows(quarantine_df, run_sql(sample_dir, expected_sql)[1])
