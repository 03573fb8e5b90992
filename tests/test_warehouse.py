"""Test warehouse loads: validation, merge rules, atomicity and idempotency. All operators are fictional."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from quarterbook.jobs.loading import (
    INPUT_NAMES,
    LoadRefusedError,
    load,
    refresh_warehouse,
)
from quarterbook.plans import integrity, loading
from quarterbook.queries.loading import warehouse_load
from quarterbook.storage.versions import VersionedFolder
from quarterbook.storage.warehouse import SCHEMAS, Warehouse
from quarterbook.storage.workspace import get_shared_folder
from tests.small_market import AGGREGATED_CSV, LEDGER, REGISTRY
from tests.support import assert_same_rows, table

ALFA = "00000001000136"


def make_staged_expenses(spark, *rows):
    records = (
        dict(zip(("ano", "trimestre", "valor_despesas", "cnpj"), row)) for row in rows
    )
    defaults = {"cnpj": ALFA, "razao_social": " ALFA "}
    return table(
        spark,
        "staged_expenses",
        (defaults | row | {"row_seq": n} for n, row in enumerate(records)),
    )


def amounts(warehouse):
    return sorted(
        warehouse.read("expenses")
        .select("ano", "trimestre", "valor_despesas")
        .collect()
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    operators_df = table(
        spark, "stored_operators", [{"cnpj": ALFA, "razao_social": "ALFA"}]
    )
    return Warehouse(
        spark, str(tmp_path / "ware house [1]"), {"operators": operators_df}
    )


def test_missing_tables_read_as_empty_with_expected_schema(spark, tmp_path):
    for name, schema in SCHEMAS.items():
        df = Warehouse(spark, str(tmp_path / "new")).read(name)
        assert (df.schema, df.count()) == (schema, 0)


def test_initial_load_creates_tables_and_reload_is_idempotent(
    spark, sample_dir, tmp_path
):
    for name in INPUT_NAMES.values():
        (tmp_path / f"{name}.parquet").symlink_to(f"{sample_dir}/{name}.parquet")
    root, snapshots = str(tmp_path / "warehouse"), []
    for unexpected_outcomes in ({"updated", "kept"}, {"inserted"}):
        assert not unexpected_outcomes & {
            row.outcome for row in warehouse_load(spark, str(tmp_path), root).collect()
        }
        snapshots.append(
            [sorted(Warehouse(spark, root).read(name).collect()) for name in SCHEMAS]
        )
    assert all(snapshots[0]) and snapshots[0] == snapshots[1]


def test_operator_update_requires_same_or_newer_registration_date(spark):
    stored_date = date(2020, 1, 1)
    cases = [
        (None, "2020-01-01"),
        (stored_date, "01/01/2020"),
        (stored_date, "2021-01-01"),
    ]
    cases += [(stored_date, "2019-12-31"), (stored_date, None), (None, None)]
    stored_rows = [
        dict(cnpj=f"{n:014d}", razao_social="OLD", uf="SP", data_registro_ans=case[0])
        for n, case in enumerate(cases)
    ]
    incoming_rows = [
        dict(row_seq=n, cnpj=f"{n:014d}", razao_social="NEW", data_registro_ans=case[1])
        for n, case in enumerate([*cases, (None, None)])
    ]
    accepted_df = loading.select_accepted(
        loading.validate_staged_operators(table(spark, "registry_rows", incoming_rows))
    )
    merged_df = loading.merge(
        "operators", table(spark, "stored_operators", stored_rows), accepted_df
    ).orderBy("cnpj")
    expected = (
        [("NEW", None, "updated")] * 3
        + [("OLD", "SP", "kept")] * 3
        + [("NEW", None, "inserted")]
    )
    assert merged_df.select("razao_social", "uf", "outcome").collect() == expected


def test_no_fallback_to_older_row_when_latest_violates_constraint(spark):
    rows = [
        dict(razao_social="A", data_registro_ans="2001-01-01"),
        dict(razao_social="A", data_registro_ans="2002-01-01", cep="1234567"),
        dict(razao_social=" ", data_registro_ans="2003-01-01"),
        dict(razao_social="A", uf="S1"),
    ]
    registry_df = table(
        spark,
        "registry_rows",
        (row | {"cnpj": ALFA, "row_seq": n} for n, row in enumerate(rows)),
    )
    reasons_df = loading.validate_staged_operators(registry_df).select(
        "row_seq", "reason"
    )
    assert_same_rows(
        reasons_df, enumerate(["superseded", "constraint", "format", "superseded"])
    )


def test_load_rewrites_only_affected_partitions_and_preserves_raw_rejects(
    spark, warehouse
):
    first_result = load(
        warehouse,
        {
            "expenses": make_staged_expenses(
                spark, ("2024", "4", "1"), ("2025", "1", "2")
            )
        },
    )
    updates_df = make_staged_expenses(
        spark,
        ("2025", "1", "3,0"),
        ("2025", "2", "4"),
        ("1999", "1", "5"),
        ("2025", "3", "1.2.3"),
    )
    result = load(warehouse, {"expenses": updates_df})
    assert amounts(warehouse) == [(2024, 4, 1), (2025, 1, 3), (2025, 2, 4)]
    assert [
        path.name
        for path in Path(result.path.removeprefix("file:")).glob("expenses/ano=*")
    ] == ["ano=2025"]
    assert (
        Warehouse(spark, first_result.path.rpartition("/")[0]).read("operators").count()
        == 1
    )
    assert warehouse.superseded() == [
        f"{first_result.path}/expenses/ano=2025/trimestre=1"
    ]
    assert_same_rows(
        result.merged["expenses"].select("outcome"),
        [("kept",), ("updated",), ("inserted",)],
    )
    rejects_df = result.rejects["expenses"].select(
        "razao_social", "valor_despesas", "reason"
    )
    assert_same_rows(
        rejects_df, [(" ALFA ", "5", "constraint"), (" ALFA ", "1.2.3", "format")]
    )

    for reload_df in (updates_df, updates_df.limit(0)):
        load(warehouse, {"expenses": reload_df})
        assert amounts(warehouse) == [(2024, 4, 1), (2025, 1, 3), (2025, 2, 4)]


def test_failed_or_rejected_load_rolls_back_and_cleans_up(spark, warehouse):
    first_result = load(
        warehouse, {"expenses": make_staged_expenses(spark, ("2025", "1", "2"))}
    )
    shared_paths_before = set(Path(get_shared_folder(spark)).iterdir())
    failing_df = make_staged_expenses(spark, ("2025", "1", "9")).withColumn(
        "ano", raise_error(lit("lost")).cast("string")
    )
    with pytest.raises(PySparkException, match="USER_RAISED_EXCEPTION"):
        load(warehouse, {"expenses": failing_df})
    with pytest.raises(LoadRefusedError, match="orphan"):
        load(
            warehouse,
            {
                "expenses": make_staged_expenses(
                    spark, ("2025", "1", "9"), ("2025", "1", "9", "9" * 14)
                )
            },
            strict=True,
        )
    assert amounts(warehouse) == [(2025, 1, 2)]
    assert (
        len(list(Path(first_result.path.removeprefix("file:")).parent.iterdir())) == 1
    )
    assert set(Path(get_shared_folder(spark)).iterdir()) == shared_paths_before


def test_readers_ignore_uncommitted_versions(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    (tmp_path / "v00000001-killed" / "table").mkdir(parents=True)
    assert folder.latest() is None and folder.versions("table") == []
    with folder.publish() as path:
        assert folder.latest() is None
    assert folder.versions() == [(1, path)]


def test_finds_latest_of_many_versions(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    for _ in range(25):
        with folder.publish() as path:
            pass
    assert folder.latest() == (25, path)
    assert [version.number for version in folder.versions()] == list(range(1, 26))


def test_only_one_concurrent_publish_commits(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(
        RuntimeError, match="another run"
    ), folder.publish(), folder.publish() as committed_path:
        pass
    assert folder.versions() == [(1, committed_path)]


def test_duplicate_keys_can_be_summed_before_load(spark, warehouse):
    staged_df = make_staged_expenses(
        spark,
        ("2025", "1", "1,5"),
        ("2025", "1", "2", "00.000.001/0001-36"),
        ("2025", "1", "x"),
    )
    result = load(warehouse, {"expenses": loading.sum_duplicate_keys(staged_df)})
    assert amounts(warehouse) == [(2025, 1, 3.5)]
    assert result.reject_list().collect() == [("staged_expenses", 2, "format")]


def test_refresh_populates_all_tables(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    refresh_warehouse(
        warehouse,
        table(spark, "ledger_lines", LEDGER),
        table(spark, "registry_rows", REGISTRY),
    )
    assert (
        warehouse.read("operators").count(),
        warehouse.read("expenses").count(),
    ) == (5, 9)
    assert (
        sorted(",".join(map(str, row)) for row in warehouse.read("summaries").collect())
        == AGGREGATED_CSV
    )
    checks_df = integrity.violations({name: warehouse.read(name) for name in SCHEMAS})
    assert {row.violations for row in checks_df.collect()} == {0}


def test_integrity_check_counts_violations_from_external_writers(spark):
    expense = dict(
        cnpj=ALFA, razao_social="A", ano=2025, trimestre=1, valor_despesas=Decimal(1)
    )
    rows_by_table = {
        "operators": [
            dict(cnpj=ALFA, razao_social="A", uf="sp"),
            dict(cnpj=ALFA, razao_social="A", ddd="11\n"),
        ],
        "expenses": [
            expense,
            expense,
            expense | dict(ano=1999),
            expense | dict(cnpj=None),
        ],
        "summaries": [],
    }
    checks_df = integrity.violations(
        {
            name: table(spark, f"stored_{name}", rows_by_table[name])
            for name in rows_by_table
        }
    )
    expected = [
        ("operators", "state_has_2_letters", 1, 2),
        ("operators", "area_code_has_2_digits", 1, 2),
        ("operators", "key_is_unique", 2, 2),
        ("expenses", "key_is_unique", 2, 4),
        ("expenses", "year_is_2000_to_2100", 1, 4),
        ("expenses", "cnpj_has_14_digits", 1, 4),
        ("expenses", "operator_exists", 1, 4),
    ]
    assert_same_rows(checks_df.filter("violations > 0"), expected)
