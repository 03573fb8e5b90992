"""End-to-end tests on the small market dataset: archive ingestion, output files, warehouse load and reports."""

import json
from collections import defaultdict
from decimal import Decimal
from pathlib import Path

import pytest

from quarterbook.jobs import loading, quarterly
from quarterbook.jobs.reports import publish_pages
from quarterbook.plans import market, serving
from quarterbook.queries import analytics
from quarterbook.schemas import MissingColumnsError
from quarterbook.storage.versions import VersionedFolder
from quarterbook.storage.warehouse import Warehouse
from quarterbook.storage.workspace import get_shared_folder
from tests.made_files import make_sheet_xml, workbook, make_zip
from tests.small_market import AGGREGATED_CSV, LEDGER, REGISTRY, REGISTRY_CSV
from tests.support import assert_same_rows, read_csv_output, table

PORTAL_URL = "https://portal.example"
EXPECTED_COUNTS = {
    "consolidated": 11,
    "validated": 7,
    "invalid": 4,
    "enriched": 7,
    "unmatched": 0,
    "aggregated": 3,
}


def list_intermediate_files(spark) -> set[Path]:
    return {
        path for path in Path(get_shared_folder(spark)).rglob("*") if path.is_file()
    }


@pytest.fixture(scope="module")
def portal_run(spark, tmp_path_factory):
    lines = defaultdict(lambda: [["REG_ANS", "DESCRICAO", "VL_SALDO_FINAL"]])
    for line in LEDGER:
        lines[line["file_path"][:6]].append(
            [line["reg_ans"], line["descricao"], line["vl_saldo_final"]]
        )
    members = {
        tag: ("a.txt", "\n".join(map("|".join, rows)).encode("latin-1"))
        for tag, rows in lines.items()
    }
    members["3T2025"] = ("a.xlsx", workbook({"a": make_sheet_xml(lines["3T2025"])}))
    archives = {
        f"p/{tag[2:]}/{tag}/{tag}.zip": make_zip([member, ("empty.csv", "")])
        for tag, member in members.items()
    }
    archives["p/2025/3T2025/3T2025_cut.zip"] = b"PK"
    links = {
        "demonstracoes/": ["2024/", "2025/"],
        "demonstracoes/2024/": ["4T2024.zip"],
        "demonstracoes/2025/": [
            "1T2025.zip",
            "2T2025.zip",
            "3T2025.zip",
            "3T2025_cut.zip",
            "3T2025_late.zip",
        ],
        "cadastro/": ["notes.csv", "Relatorio_cadop.csv"],
    }
    pages = [
        {
            "url": f"{PORTAL_URL}/{page}",
            "portal": "p",
            "html": "".join(f"<a href={href}>" for href in hrefs),
        }
        for page, hrefs in links.items()
    ]
    registry = {
        "url": f"{PORTAL_URL}/cadastro/Relatorio_cadop.csv",
        "file_bytes": REGISTRY_CSV.encode("latin-1"),
    }
    return quarterly.run_from_portals(
        table(spark, "listing_pages", pages),
        table(
            spark,
            "ledger_archives",
            (
                {"archive_path": path, "file_bytes": data}
                for path, data in archives.items()
            ),
        ),
        table(spark, "registry_files", [registry]),
        str(tmp_path_factory.mktemp("run")),
    )


@pytest.fixture(scope="module")
def warehouse_dir(spark, portal_run, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("warehouse"))
    loading.load_run(Warehouse(spark, root), portal_run.path)
    return root


def test_portal_run_writes_expected_outputs(portal_run):
    header = "RazaoSocial,UF,TotalDespesas,MediaDespesas,DesvioPadraoDespesas"
    assert read_csv_output(portal_run.path, "aggregated") == (header, AGGREGATED_CSV)
    assert read_csv_output(portal_run.path, "aggregated_gz") == (header, AGGREGATED_CSV)
    header, invalid_rows = read_csv_output(portal_run.path, "invalid")
    assert header == "CNPJ,RazaoSocial,Trimestre,Ano,ValorDespesas,Motivo"
    assert sorted(invalid_rows) == [
        ",,3,2025,-5.00000,CNPJ_INVALIDO;RAZAO_SOCIAL_VAZIA;VALOR_NAO_POSITIVO",
        "00000002000180,BETA ODONTO,2,2025,0.00000,VALOR_NAO_POSITIVO",
        "00000004000199,DELTA DV ERRADO,1,2025,900.00000,CNPJ_INVALIDO",
        "00000004000199,DELTA DV ERRADO,3,2025,810.00000,CNPJ_INVALIDO",
    ]
    assert (
        "00.000.002/0001-80,BETA ODONTO,1,2025,100.00000"
        in read_csv_output(portal_run.path, "consolidated")[1]
    )
    header = "CNPJ,RazaoSocial,Trimestre,Ano,ValorDespesas,RegistroANS,Modalidade,UF,DataRegistroANS"
    assert read_csv_output(portal_run.path, "unmatched") == (header, [])


def test_portal_run_reports_expected_counts(portal_run):
    expected = EXPECTED_COUNTS | {
        "registry": 7,
        "wanted_archives": 5,
        "skipped_archives": 2,
        "skipped_statements": 3,
    }
    assert expected.items() <= portal_run.report.items()
    assert (
        json.loads(
            Path(portal_run.path.removeprefix("file:"), "report.json").read_text()
        )
        == portal_run.report
    )


def test_missing_registry_is_reported_or_raises_when_required(spark, tmp_path):
    listings = {
        "a/cadastro/": "<a href=x.csv>",
        "b/cadastro/": "<a href=x.pdf>",
        "c/demonstracoes/": "",
    }
    pages = [
        {"url": f"{PORTAL_URL}/{page}", "portal": page[0], "html": html}
        for page, html in listings.items()
    ]
    landed_dfs = table(spark, "ledger_archives", []), table(spark, "registry_files", [])
    inputs = table(spark, "listing_pages", pages), *landed_dfs
    files_before = list_intermediate_files(spark)
    with pytest.raises(ValueError, match="no portal has a usable registry"):
        quarterly.run_from_portals(*inputs, str(tmp_path), require_registry=True)
    assert not list(tmp_path.iterdir())
    skipped_df = spark.read.parquet(
        quarterly.run_from_portals(*inputs, str(tmp_path)).path + "/skipped_registry"
    )
    assert_same_rows(
        skipped_df.select("portal", "problem"),
        [("a", "not_landed"), ("b", "no_link"), ("c", "no_link")],
    )
    assert list_intermediate_files(spark) <= files_before


def test_run_and_load_clean_up_intermediate_files_and_report_orphaned_dirs(
    spark, tmp_path
):
    orphaned_dirs = [
        tmp_path / "run" / "v00000001-killed",
        Path(get_shared_folder(spark), "staging-v00000001-killed-0"),
    ]
    for path in orphaned_dirs:
        path.mkdir(parents=True)
    files_before = list_intermediate_files(spark)
    inputs = table(spark, "ledger_lines", LEDGER), table(
        spark, "registry_rows", REGISTRY
    )
    run = quarterly.run_from_ledger(*inputs, str(tmp_path / "run"))
    loaded = loading.load_csv(
        Warehouse(spark, str(tmp_path / "warehouse")),
        summaries_csv=f"{run.path}/aggregated",
    )
    assert list_intermediate_files(spark) <= files_before
    assert run.rows.count() == loaded.merged["summaries"].count() == 3
    assert run.report["abandoned"] == [f"file:{path}" for path in orphaned_dirs]


def test_ledger_rerun_supersedes_previous_output(spark, tmp_path):
    lines = table(spark, "ledger_lines", LEDGER)
    registry = table(spark, "registry_rows", REGISTRY)
    assert (
        quarterly.run_from_ledger(lines, registry, str(tmp_path), quarters=4).report[
            "consolidated"
        ]
        == 12
    )
    assert (
        EXPECTED_COUNTS.items()
        <= quarterly.run_from_ledger(lines, registry, str(tmp_path)).report.items()
    )
    assert (
        read_csv_output(
            VersionedFolder(spark, str(tmp_path)).latest().path, "aggregated"
        )[1]
        == AGGREGATED_CSV
    )


def test_quarter_without_claims_counts_toward_limit_and_writes_header_only_csv(
    spark, tmp_path
):
    lines = table(
        spark,
        "ledger_lines",
        [*LEDGER, {"file_path": "3T2025/4T2025.csv", "descricao": "Receitas"}],
    )
    result = quarterly.consolidate_lines(
        lines, table(spark, "registry_rows", REGISTRY), str(tmp_path), quarters=1
    )
    assert read_csv_output(result.path, "consolidated") == (
        "CNPJ,RazaoSocial,Trimestre,Ano,ValorDespesas",
        [],
    )


def test_enrich_flags_missing_registration_or_blank_id_as_unmatched(spark, tmp_path):
    valid_df = table(
        spark,
        "staged_expenses",
        [{"cnpj": cnpj} for cnpj in ("00000001000136", "00000002000180", "7")],
    )
    registry_rows = [
        REGISTRY[1],
        REGISTRY[0] | {"row_seq": 9},
        REGISTRY[2] | {"registro_operadora": ""},
    ]
    registry = table(spark, "registry_rows", registry_rows)
    enriched_df = quarterly.enrich(
        valid_df, registry.drop("data_registro_ans"), str(tmp_path)
    ).rows
    assert_same_rows(
        enriched_df.select("uf", "unmatched"),
        [("RJ", False), ("SP", True), (None, True)],
    )
    with pytest.raises(MissingColumnsError, match="modalidade, uf"):
        quarterly.enrich(valid_df, registry.drop("uf", "modalidade"), str(tmp_path))


def test_analytics_queries_on_loaded_warehouse(spark, warehouse_dir):
    growth_df = analytics.top_growth(spark, warehouse_dir).select(
        "razao_social", "crescimento_percentual"
    )
    assert growth_df.collect() == [
        ("BETA ODONTO", 200),
        ("ALFA SAUDE", 50),
        ("DELTA DV ERRADO", -10),
    ]
    assert analytics.state_distribution(spark, warehouse_dir).collect() == [
        ("SP", 3400, 1700, 1),
        ("BA", 50, 50, 2),
    ]
    assert analytics.above_average_count(spark, warehouse_dir).collect() == [(2,)]
    total, mean, top_spenders = analytics.statistics_summary(
        spark, warehouse_dir
    ).first()
    assert (total, round(mean, 5)) == (5200, 577.77778)
    names = [
        "ALFA SAUDE",
        "DELTA DV ERRADO",
        "BETA ODONTO",
        "GAMA DATADA",
        "EPSILON SEM UF",
    ]
    assert [spender[1:] for spender in top_spenders] == list(
        zip(names, (3000, 1710, 400, 50, 40))
    )


def test_operator_page_detail_and_history_requests(spark, warehouse_dir):
    operators, expenses = map(
        Warehouse(spark, warehouse_dir).read, ("operators", "expenses")
    )
    data, meta = serving.get_operator_page(operators, 2, 2).first()
    assert ([entry.razao_social for entry in data], meta) == (
        ["DELTA DV ERRADO", "EPSILON SEM UF"],
        (2, 2, 5, 3),
    )
    assert serving.get_operator_page(operators, 2_000_000_000, 100).first() == (
        [],
        (2_000_000_000, 100, 5, 1),
    )
    assert (
        serving.get_operator_detail(operators, "00.000.003/0001-25").first().uf == "MG"
    )
    assert serving.get_operator_detail(operators, "3000125").isEmpty()
    assert serving.get_expense_history(expenses, "00.000.002/0001-80").collect() == [
        (2025, 1, 100),
        (2025, 3, 300),
    ]
    with pytest.raises(ValueError):
        serving.get_expense_history(expenses, "none")
    with pytest.raises(ValueError):
        serving.get_operator_page(operators, 1, 101)


@pytest.mark.parametrize("shallow_rows", [0, serving.SHALLOW_ROWS])
def test_operator_page_sorts_names_by_collation(spark, monkeypatch, shallow_rows):
    monkeypatch.setattr(serving, "SHALLOW_ROWS", shallow_rows)
    names = ["Zeta", "beta", "Ágil", "Gama"]
    operators = table(
        spark,
        "stored_operators",
        [{"cnpj": name, "razao_social": name} for name in names],
    )
    for collation, expected in (
        ("UTF8_BINARY", ["beta", "Ágil"]),
        ("UNICODE", ["Gama", "Zeta"]),
    ):
        page = serving.get_operator_page(operators, 2, 2, collation).first()
        assert [entry.razao_social for entry in page.data] == expected


def test_publish_pages_writes_json_responses(spark, warehouse_dir, tmp_path):
    params = [(4, 1), (2_000_000_000, 100), (0, 10)]
    requests = [
        dict(request_id=n, route="list", page_no=page, page_size=size)
        for n, (page, size) in enumerate(params)
    ]
    operators = Warehouse(spark, warehouse_dir).read("operators")
    publish_pages(table(spark, "api_requests", requests), operators, str(tmp_path))
    part_files = tmp_path.glob("*/responses/part-*")
    responses = [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_text().splitlines()
    ]
    entry = {
        "cnpj": "00000005000114",
        "razao_social": "EPSILON SEM UF",
        "modalidade": "Autogestão",
        "uf": None,
    }
    assert sorted(responses, key=str) == [
        {
            "request_id": 0,
            "data": [entry],
            "meta": {"page": 4, "limit": 1, "total": 5, "total_pages": 5},
        },
        {
            "request_id": 1,
            "data": [],
            "meta": {"page": 2_000_000_000, "limit": 100, "total": 5, "total_pages": 1},
        },
    ]


def test_count_above_mean_is_strict_and_single_period_growth_is_zero(spark):
    rows = [
        {
            "cnpj": cnpj,
            "razao_social": cnpj,
            "ano": 2025,
            "trimestre": quarter,
            "valor_despesas": Decimal(value),
        }
        for cnpj, value in (("a", "0.1"), ("b", "0.2"), ("c", "0.3"))
        for quarter in (1, 2)
    ]
    expenses = table(spark, "stored_expenses", rows)
    assert market.count_above_mean(expenses).collect() == [(1,)]
    growth_df = market.find_fastest_growing(expenses.filter("trimestre = 1"), count=2)
    assert growth_df.select("cnpj", "crescimento_percentual").collect() == [
        ("a", 0),
        ("b", 0),
    ]
