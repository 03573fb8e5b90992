"""Tests for job behavior on a cluster: scan pruning, code paths for large inputs, and task retries."""

import re
from types import SimpleNamespace

import pytest

from quarterbook.jobs import intake, loading, quarterly
from quarterbook.operators import lookup
from quarterbook.operators.sizing import (
    get_broadcast_threshold,
    repartition_if_few_splits,
)
from quarterbook.plans import claims, market, serving, statements
from quarterbook.queries.catalog import QUERIES
from quarterbook.sources.file_tree import read_statement_tree
from quarterbook.sources.listings import extract_page_links
from quarterbook.sources.tables import read_table
from quarterbook.storage.warehouse import Warehouse
from quarterbook.storage.workspace import get_shared_folder
from tests.small_market import AGGREGATED_CSV, LEDGER, REGISTRY
from tests.support import (
    assert_same_rows,
    read_csv_output,
    fail_first_attempt,
    physical_plan,
    run_sql,
    settings,
    get_reference_sql,
    table,
)


def scan_details(df, label: str) -> list[str]:
    return re.findall(f"{label}: (.*)", physical_plan(df, "formatted"))


def test_ledger_scan_prunes_columns_and_pushes_down_file_filter(spark, sample_dir):
    totals_df = claims.compute_claims_totals(
        claims.filter_recent_claims_lines(
            read_table(spark, sample_dir, "ledger_lines"), 1
        )
    )
    (read_schema,), (pushed_filters,) = scan_details(
        totals_df, "ReadSchema"
    ), scan_details(totals_df, "PushedFilters")
    assert re.findall(r"(\w+):", read_schema) == [
        "file_path",
        "reg_ans",
        "descricao",
        "vl_saldo_final",
    ]
    assert "StringContains(file_path" in pushed_filters
    assert physical_plan(totals_df).count("Exchange") == 1


def test_reports_prune_partitions_and_push_down_operator_filter(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    loading.refresh_warehouse(
        warehouse,
        table(spark, "ledger_lines", LEDGER),
        table(spark, "registry_rows", REGISTRY),
    )
    expenses_df = warehouse.read("expenses")
    partition_filters = scan_details(
        market.find_fastest_growing(expenses_df), "PartitionFilters"
    )
    assert len(partition_filters) == 2 and all(
        "= 2025" in condition for condition in partition_filters
    )
    assert (
        "EqualTo(cnpj,12)"
        in scan_details(
            serving.get_expense_history(expenses_df, "1-2"), "PushedFilters"
        )[0]
    )


def test_files_from_older_quarters_are_never_opened(spark, tmp_path):
    for name in ("1T2020.csv", "1T2025.csv"):
        (tmp_path / name).write_text("REG_ANS;DESCRICAO;VL_SALDO_FINAL\n1;x;2\n")
    recent_df = statements.select_recent_statement_files(
        read_statement_tree(spark, str(tmp_path)), quarters=1
    )
    (tmp_path / "1T2020.csv").unlink()
    assert statements.scan_statements(recent_df).select("ano", "valor").collect() == [
        (2025, 2)
    ]


def test_readers_prune_partitions_by_file_format(spark, sample_dir, tmp_path):
    files_df = statements.with_format(read_table(spark, sample_dir, "ledger_files"))
    files_df.write.partitionBy("file_format").parquet(
        str(tmp_path / "ledger_files.parquet")
    )
    result_df = QUERIES["files_with_claims"](spark, str(tmp_path))
    delimited_filter, workbook_filter = scan_details(result_df, "PartitionFilters")
    assert "= delimited" in delimited_filter and "= workbook" in workbook_filter
    assert_same_rows(result_df, QUERIES["files_with_claims"](spark, sample_dir))


def test_path_list_is_broadcast_only_within_size_limit(spark, sample_dir, monkeypatch):
    files_df = read_table(spark, sample_dir, "ledger_files")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert get_broadcast_threshold(spark) == 1024
        assert "BroadcastHashJoin" in physical_plan(
            lookup.select_files(files_df, files_df, "file_path")
        )
        monkeypatch.setattr(lookup, "PATH_LIST_BYTES", 100)
        assert "BroadcastHashJoin" not in physical_plan(
            lookup.select_files(files_df, files_df, "file_path")
        )


def test_repartitions_only_inputs_with_few_splits(spark, sample_dir):
    ledger_df = read_table(spark, sample_dir, "ledger_lines")
    assert (
        repartition_if_few_splits(ledger_df).rdd.getNumPartitions()
        > ledger_df.rdd.getNumPartitions()
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        assert repartition_if_few_splits(ledger_df) is ledger_df


@pytest.mark.parametrize(
    "name",
    [
        "ledger_to_summary",
        "load_rejects",
        "operator_pages",
        "expense_histories",
        "operator_identity_groups",
    ],
)
def test_salted_joins_match_reference_sql(spark, rough_dir, monkeypatch, name):
    monkeypatch.setattr(lookup, "HOT_KEY_ROWS", 1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_same_rows(
            QUERIES[name](spark, rough_dir),
            run_sql(rough_dir, get_reference_sql(name))[1],
        )


@pytest.mark.parametrize(
    ("name", "inputs"),
    [
        ("warehouse_load", loading.INPUT_NAMES.values()),
        ("refresh_warehouse_from_ledger", ["registry_rows"]),
    ],
)
def test_load_scans_each_large_input_once(spark, sample_dir, monkeypatch, name, inputs):
    df_class, plans = type(spark.range(0)), []
    write = df_class.write.fget
    collect = df_class.collect
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: plans.append(physical_plan(df)) or write(df)),
    )
    monkeypatch.setattr(
        df_class, "collect", lambda df: plans.append(physical_plan(df)) or collect(df)
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 999,
        },
    ):
        QUERIES[name](spark, sample_dir)
    assert {
        "".join(plans).count(f"/{table_name}.parquet") for table_name in inputs
    } == {1}


def test_outer_join_salts_hot_key_even_when_preserved_side_is_small(spark):
    skewed_df = spark.range(2_000_000).selectExpr("id", "0L AS key")
    small_df = spark.range(3).toDF("key")
    assert "_salt" in physical_plan(
        lookup.lookup(skewed_df, small_df, ["key"], "right")
    )


def test_link_extraction_udf_is_evaluated_once(spark, sample_dir):
    links_df = extract_page_links(
        read_table(spark, sample_dir, "listing_pages")
    ).filter("href LIKE '%.zip' OR href LIKE '%/'")
    assert physical_plan(links_df).count("ArrowEvalPython") == 1


def test_task_retries_do_not_drop_or_duplicate_rows(spark, sample_dir, tmp_path):
    inputs = table(spark, "ledger_lines", LEDGER), table(
        spark, "registry_rows", REGISTRY
    )
    result = quarterly.run_from_ledger(
        *(fail_first_attempt(df.coalesce(2)) for df in inputs), str(tmp_path / "run")
    )
    assert read_csv_output(result.path, "aggregated")[1] == AGGREGATED_CSV

    archives_df = read_table(spark, sample_dir, "ledger_archives")
    retried_df = intake.extract(
        fail_first_attempt(archives_df), str(tmp_path / "retried")
    )
    assert_same_rows(retried_df, intake.extract(archives_df, str(tmp_path / "smooth")))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
