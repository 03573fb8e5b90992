"""End-to-end CLI tests, running each stage from a directory of synthetic archives through to warehouse queries."""

import json
from itertools import groupby
from operator import itemgetter

from quarterbook.cli import main
from tests.made_files import make_zip
from tests.small_market import AGGREGATED_CSV, LEDGER, REGISTRY_CSV
from tests.support import read_csv_output


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, capsys):
    def run_cli(*args) -> str:
        assert main([str(arg) for arg in args], spark) == 0
        return capsys.readouterr().out

    def run_stage(name: str, *inputs) -> str:
        return json.loads(run_cli(name, *inputs, tmp_path / name))["path"]

    (tmp_path / "raw").mkdir()
    for file_name, rows in groupby(LEDGER, itemgetter("file_path")):
        csv_body = "".join(
            "{reg_ans};{descricao};{vl_saldo_final}\n".format(**row) for row in rows
        )
        archive = make_zip([("a.csv", f"REG_ANS;DESCRICAO;VL_SALDO_FINAL\n{csv_body}")])
        (tmp_path / "raw" / file_name).with_suffix(".zip").write_bytes(archive)
    registry = tmp_path / "registry.csv"
    registry.write_bytes(REGISTRY_CSV.encode("latin-1"))

    run_cli("extract", tmp_path / "raw", tmp_path / "tree")
    assert "3T2025/a.csv" in run_cli("ingest", tmp_path / "tree", tmp_path / "ledger")
    consolidated = (
        run_stage("consolidate", tmp_path / "tree", registry) + "/consolidated"
    )
    validated = run_stage("validate", consolidated) + "/validated"
    aggregated = run_stage(
        "aggregate", run_stage("enrich", validated, registry) + "/enriched"
    )
    assert read_csv_output(aggregated, "aggregated")[1] == AGGREGATED_CSV
    full_run_path = run_stage("run-files", tmp_path / "tree", registry)
    assert read_csv_output(full_run_path, "aggregated")[1] == AGGREGATED_CSV

    warehouse = tmp_path / "warehouse"
    run_cli(
        "load",
        warehouse,
        "--registry",
        f"{full_run_path}/registry",
        "--expenses",
        consolidated,
        "--strict",
    )
    assert (
        json.loads(run_cli("operators", warehouse, "--limit", 2))["meta"]["total_pages"]
        == 3
    )
    assert (
        json.loads(run_cli("operator", warehouse, "00.000.001/0001-36"))[
            "data_registro_ans"
        ]
        == "2015-06-01"
    )
    assert len(json.loads(run_cli("history", warehouse, "00000001000136"))) == 3
    assert json.loads(run_cli("statistics", warehouse))["total_despesas"] == 5200
    assert "BETA ODONTO" in run_cli(
        "query", "top_growth", warehouse, "--output", tmp_path / "growth"
    )
    assert "SP" not in run_cli("query", "state_distribution", warehouse)
    run_cli("load-run", warehouse, tmp_path / "run-files")
    assert "SP" in run_cli("query", "state_distribution", warehouse)


def test_invalid_input_exits_with_error_message(spark, tmp_path, capsys):
    (tmp_path / "registry.csv").write_text("cnpj;uf\n1;SP\n")
    expected_errors = {
        (
            "consolidate",
            str(tmp_path),
            str(tmp_path / "registry.csv"),
            str(tmp_path / "out"),
        ): "needs the columns",
        ("load-run", str(tmp_path), str(tmp_path)): "no whole run",
        ("operator", str(tmp_path), "123"): "no operator has",
        ("query", "nothing", str(tmp_path)): "there is no query",
        ("query", "top_growth", str(tmp_path), "--quarters", "2"): "takes no number",
    }
    for args, message in expected_errors.items():
        assert main(args, spark) == 1
        assert message in capsys.readouterr().err


def test_list_command_describes_every_query(capsys):
    assert main(["list"]) == 0
    assert all(len(line.split()) > 4 for line in capsys.readouterr().out.splitlines())
