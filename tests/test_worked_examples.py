"""Test queries on small synthetic inputs against hand-computed results, covering ties, nulls and boundary values."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from quarterbook.queries.catalog import QUERIES
from quarterbook.schemas import TABLE_SCHEMAS
from tests.small_market import LEDGER, REGISTRY
from tests.support import assert_same_rows, started_together

A = "00000001000136"
B = "00000002000180"
C = "00000003000125"
D = "00000005000114"
CLAIM_DESCRIPTION = "Despesas com eventos"
EARLY = datetime(2025, 6, 30, 23, 59, tzinfo=UTC)
LATE = datetime(2025, 7, 1, tzinfo=UTC)


def rows(columns: str, *values: tuple, **defaults: object) -> list[dict]:
    """Build row dicts for the given columns, with a 1-based `row_seq` and `request_id` for tables that use them."""
    return [
        {
            "row_seq": row_number,
            "request_id": row_number,
            **defaults,
            **dict(zip(columns.split(), row, strict=True)),
        }
        for row_number, row in enumerate(values, 1)
    ]


def expenses(*values: tuple) -> list[dict]:
    """Build stored expense rows with `razao_social` set to the quarter label, e.g. 1T2025."""
    records = rows("cnpj ano trimestre valor_despesas", *values)
    return [
        row | {"razao_social": f"{row['trimestre']}T{row['ano']}"} for row in records
    ]


def accounts(*values: tuple) -> list[dict]:
    return rows(
        "file_path cd_conta_contabil vl_saldo_inicial vl_saldo_final",
        *values,
        reg_ans="1",
        landed_at=EARLY,
    )


OPERATORS = rows(
    "cnpj razao_social uf modalidade data_registro_ans",
    (A, "Alfa", "SP", "m", date(2020, 1, 1)),
    (B, "Beta", "SP", None, None),
    (C, "Gama", None, "m", date(2020, 1, 1)),
)
STAGED_COLUMNS = "cnpj razao_social ano trimestre valor_despesas"
SUMMARY_COLUMNS = "razao_social uf total_despesas media_despesas desvio_padrao_despesas"
BALANCES = accounts(
    ("4T2024", "1", None, "500"),
    ("1T2025", "1", "0", "10"),
    ("2T2025", "1", "11", "20"),
    ("3T2025", "1", "18,99", "30"),
    ("4T2025", "1", None, "40"),
    ("1T2025", "2", "0", "10"),
    ("3T2025", "2", "99", "10"),
)

# Maps each query name to (input tables, columns to compare, expected rows).
EXAMPLES = {
    "load_summaries": (
        {
            "stored_summaries": rows(
                SUMMARY_COLUMNS, ("Old", "SP", 1, 1, 1), ("Twice", "SP", 2, 2, 2)
            ),
            "staged_summaries": rows(
                SUMMARY_COLUMNS,
                (" Old ", " sp", "1.000,5", ".5", "0"),
                ("old", "SP", "0.000005", "5.", "0"),
                ("Twice", "SP", "9", "9", "9"),
                ("Twice", "SP", "9", "9", "9"),
                ("Rounds to zero", "SP", "0.000004", "1", "0"),
                ("Digit", "S1", "1", "1", "0"),
                ("No deviation", "SP", "1", "1", None),
            ),
        },
        "*",
        [
            ("Old", "SP", Decimal("1000.5"), Decimal("0.5"), 0, "updated"),
            ("old", "SP", Decimal("0.00001"), 5, 0, "inserted"),
            ("Twice", "SP", 2, 2, 2, "kept"),
        ],
    ),
    "operator_details": (
        {
            "stored_operators": OPERATORS,
            "api_requests": rows(
                "route cnpj",
                *(
                    ("detail", cnpj)
                    for cnpj in ("x00.000.001/0001-36 ", C, C, A.lstrip("0"), None)
                ),
                ("Detail", A),
            ),
        },
        "request_id status cnpj uf",
        [
            (1, 200, A, "SP"),
            (2, 200, C, None),
            (3, 200, C, None),
            (4, 404, None, None),
            (5, 404, None, None),
        ],
    ),
    "expense_histories": (
        {
            "stored_expenses": expenses(
                (A, 2025, 1, 7), (A, 2024, 3, 9), (B, 2025, 1, 1)
            ),
            "api_requests": rows(
                "cnpj", (f"{A}-",), ("1",), ("none",), (None,), route="history"
            ),
        },
        "*",
        [
            (1, 200, A, [(2024, 3, 9.0), (2025, 1, 7.0)]),
            (2, 200, "1", []),
            (3, 400, None, None),
            (4, 400, None, None),
        ],
    ),
    "etl_reconciliation": (
        {"ledger_lines": LEDGER, "registry_rows": REGISTRY},
        "*",
        [
            *(
                ("claims_lines", 12, 5195),
                ("totals", 11, 5195),
                ("consolidated", 11, 5195),
            ),
            *(("invalid", 4, 1705), ("valid", 7, 3490), ("unmatched", 0, 0)),
            *(("no_state", 1, 40), ("aggregated", 3, 3450)),
        ],
    ),
    "restated_expenses": (
        {
            "stored_operators": OPERATORS,
            "stored_expenses": expenses(
                *((A, 2025, quarter, 800) for quarter in (1, 2, 3, 4))
            ),
            "staged_expenses": rows(
                STAGED_COLUMNS,
                (A, "1T2025", "2025", "1", "799"),
                (A, " 2T2025", "2025", "2", "800,000004"),
                (A, "3t2025", "2025", "3", "800"),
                *[(A, "twice", "2025", "4", "1")] * 2,
                (A, "new", "2026", "1", "1"),
            ),
        },
        "trimestre new_name difference change_percent",
        [(1, "1T2025", -1, Decimal("-0.13")), (3, "3t2025", 0, 0)],
    ),
    "duplicate_expense_keys": (
        {
            "staged_expenses": rows(
                STAGED_COLUMNS,
                *(
                    (cnpj, "n", "2025", "1", amount)
                    for cnpj, amount in [(A, "10,5"), (f"{A}.", "10.50"), (A, "2")]
                ),
                *(
                    (cnpj, "n", "2025", "1", amount)
                    for cnpj, amount in [(A, "0"), (B, "1"), (B, None)]
                ),
                *[(C, "n", "1999", "1", "1")] * 2,
            )
        },
        "*",
        [(A, 2025, 1, 3, 2, 2, Decimal("10.5"), 23, 3)],
    ),
    "above_quarter_average": (
        {
            "stored_expenses": expenses(
                (C, 2020, 1, 999),
                *((A, 2024, 1, 3), (B, 2024, 1, 1), (C, 2024, 1, 2)),
                *((A, 2024, 3, 30), (B, 2024, 3, 20), (C, 2024, 3, 10)),
                *((A, 2025, 1, 14), (B, 2025, 1, 32)),
            )
        },
        "*",
        [(A, "1T2025", 3, 1, 2), (B, "1T2025", 3, 2, 1)],
    ),
    "state_category_cube": (
        {
            "stored_operators": OPERATORS,
            "stored_expenses": expenses(
                (A, 2025, 1, 1), (A, 2025, 2, 2), (C, 2025, 1, 4)
            ),
        },
        "modalidade all_categories uf all_states quarter_label total_despesas operator_count media_por_operadora",
        [
            (*category, *group)
            for category in (("m", False), (None, True))
            for group in (
                *(
                    ("SP", False, "1T2025", 1, 1, 1.0),
                    ("SP", False, "2T2025", 2, 1, 2.0),
                ),
                ("SP", False, None, 3, 1, 3.0),
                *((None, False, "1T2025", 4, 1, 4.0), (None, False, None, 4, 1, 4.0)),
                *(
                    (None, True, "1T2025", 5, 2, 2.5),
                    (None, True, "2T2025", 2, 1, 2.0),
                    (None, True, None, 7, 2, 3.5),
                ),
            )
        ],
    ),
    "state_market_leaders": (
        {
            "stored_operators": rows(
                "cnpj uf", *((cnpj, "SP") for cnpj in "abcdef"), ("g", None)
            ),
            "stored_expenses": expenses(
                *((cnpj, 2025, 1, {"f": 5, "g": 9}.get(cnpj, 1)) for cnpj in "abcdefg")
            ),
        },
        "rank_no cnpj share concentration operator_count",
        [
            (1, "f", 0.5, 0.3, 6),
            *((rank_no, cnpj, 0.1, 0.3, 6) for rank_no, cnpj in enumerate("abcd", 2)),
        ],
    ),
    "operator_growth_series": (
        {
            "stored_expenses": expenses(
                (A, 2024, 1, 900), (A, 2024, 4, 800), (A, 2025, 1, 801), (B, 2025, 2, 5)
            )
        },
        "valor_despesas quarter_growth year_growth trailing_total trailing_quarters",
        [
            *((900, None, None, 900, 1), (800, None, None, 1700, 2)),
            *((801, Decimal("0.13"), -11, 1601, 2), (5, None, None, 5, 1)),
        ],
    ),
    "own_span_growth": (
        {
            "stored_expenses": expenses(
                (A, 2024, 3, 80), (A, 2024, 4, 999), (A, 2025, 2, 10), (B, 2025, 3, 5)
            )
        },
        "*",
        [(A, "2T2025", "3T2024", "2T2025", 80, 10, 3, Decimal("-87.5"), 0.5)],
    ),
    "expense_trends": (
        {
            "stored_expenses": expenses(
                *((A, 2024, 1, 1), (A, 2024, 2, 2), (A, 2024, 4, 8), (A, 2025, 1, 16)),
                *((B, 2024, quarter, 7) for quarter in (1, 2, 3, 4)),
                *((C, 2025, quarter, 1) for quarter in (1, 2, 3)),
            )
        },
        "*",
        [(A, 4, 2.0, 128.0), (B, 4, 1.0, 7.0)],
    ),
    "registry_conflicts": (
        {
            "registry_rows": rows(
                "cnpj razao_social uf data_registro_ans",
                *((A, "x", "SP", "31/02/2020"), (A, " x", "sp", "2020-01-01")),
                *((B, "y", None, "2020-01-02"), (f"{B}/", "z", "", "02/01/2020")),
                *(
                    (C, " ", None, None),
                    (C, None, None, None),
                    (D, "alone", "SP", None),
                ),
            )
        },
        "*",
        [
            (A, 2, 0, 1, 2, 1, 2, True),
            (B, 2, 0, 2, 0, 4, 4, False),
            (C, 2, 0, 0, 0, 6, None, True),
        ],
    ),
    "registry_history": (
        {
            "registry_rows": rows(
                "cnpj uf data_registro_ans",
                *(
                    (A, "RJ", "2020-02-29"),
                    (A, " sp", "29/02/2020"),
                    (A, "SP", "2021-01-01"),
                    (A, "", "2019-01-01"),
                ),
                *(
                    (A, "MG", "2021-02-29"),
                    (A, "MG", None),
                    ("123", "MG", "2020-01-01"),
                ),
            )
        },
        "version_no valid_from valid_to uf",
        [
            (1, date(2019, 1, 1), date(2020, 2, 29), None),
            (2, date(2020, 2, 29), date(2021, 1, 1), "SP"),
            (3, date(2021, 1, 1), None, "SP"),
        ],
    ),
    "stale_summaries": (
        {
            "stored_operators": OPERATORS,
            "stored_expenses": expenses(
                (A, 2024, 1, 1), (A, 2024, 2, 1), (B, 2024, 2, 1)
            ),
            "stored_summaries": rows(
                "razao_social",
                *zip(["Alfa", "alfa", "Gama", "1T2024", "2T2024"]),
                uf="SP",
            ),
        },
        "razao_social candidate_count cnpj current_name current_uf",
        [
            *(("alfa", 0, None, None, None), ("Gama", 1, C, "Gama", None)),
            *(("1T2024", 1, A, "Alfa", "SP"), ("2T2024", 2, None, None, None)),
        ],
    ),
    "amount_parser_audit": (
        {
            "ledger_lines": rows(
                "vl_saldo_final",
                ("1.000,5",),
                ("1.5",),
                (" 2",),
                ("1e13",),
                (None,),
                file_path="f",
            )
        },
        "*",
        [("f", 5, 2, 2, 3, 1004, Decimal("1017.5"), 1002, 2)],
    ),
    "period_date_mismatches": (
        {
            "ledger_lines": rows(
                "file_path data_contabil descricao",
                *(
                    ("1T2025", day, CLAIM_DESCRIPTION)
                    for day in ("31/03/2025", "2025-04-01", "2025-02-30", None)
                ),
                *(
                    ("1T2025", "2024-01-01", "other"),
                    ("untagged", "2025-01-01", CLAIM_DESCRIPTION),
                ),
                vl_saldo_final="3",
            )
        },
        "*",
        [
            ("1T2025", 2025, 1, 5, 2, 2, 3, date(2024, 1, 1), date(2025, 4, 1)),
            ("untagged", None, None, 1, 0, 1, 3, date(2025, 1, 1), date(2025, 1, 1)),
        ],
    ),
    "balance_breaks": (
        {"ledger_lines": BALANCES},
        "trimestre cd_conta_contabil previous_closing difference",
        [(3, "1", 20, Decimal("-1.01"))],
    ),
    "account_rollup_mismatches": (
        {
            "ledger_lines": accounts(
                *(
                    ("1T2025", code, None, amount)
                    for code, amount in [("4", "31"), ("41", "10"), ("42", "20")]
                ),
                *(
                    ("1T2025", code, None, amount)
                    for code, amount in [("4111", "6"), ("4112", "4"), ("41111", "6")]
                ),
                *(("1T2025 again", "4112", None, "2,99"), ("1T2025", None, None, "99")),
            )
        },
        "cd_conta_contabil balance children_total difference",
        [("41", 10, Decimal("8.99"), Decimal("1.01"))],
    ),
    "loss_ratios": (
        {
            "ledger_lines": accounts(
                *(
                    ("1T2025", code, None, amount)
                    for code, amount in [("41", "5"), ("411", "4"), ("3", "10")]
                ),
                ("1T2025", "4", None, "9"),
                *(
                    ("2T2025", code, None, amount)
                    for code, amount in [("411", "1"), ("412", "2"), ("4121", "2")]
                ),
                *(
                    ("2T2025", "31", None, "4"),
                    ("3T2025", "41", None, "1"),
                    ("3T2025", "3", None, "0"),
                ),
                ("4T2025", "3", None, "7"),
            )
        },
        "trimestre claims revenue loss_ratio",
        [(1, 5, 10, 0.5), (2, 3, 4, 0.75), (3, 1, 0, None), (4, None, 7, None)],
    ),
    "operator_changes": (
        {
            "stored_operators": OPERATORS,
            "registry_rows": rows(
                "cnpj razao_social uf data_registro_ans",
                *((A, "Alfa Nova", "sp", "01/01/2020"), (B, "undated", "RJ", None)),
                *((C, "older", "RJ", "2019-12-31"), (D, "new", "RJ", "2020-01-01")),
            ),
        },
        "*",
        [(A, "razao_social", "Alfa", "Alfa Nova"), (A, "modalidade", "m", None)],
    ),
    "copied_statement_files": (
        {
            "ledger_files": rows(
                "file_path landed_at file_bytes",
                *(
                    ("1T2025/a.csv", LATE, b"x"),
                    ("1T2025/b.csv", EARLY, b"x"),
                    ("2T2025/c.txt", EARLY, b"x"),
                ),
                *(
                    ("1T2025/a.pdf", EARLY, b"x"),
                    ("1T2025/d.csv", EARLY, b""),
                    ("1T2025/e.csv", LATE, b""),
                ),
            )
        },
        "file_path original_path same_period",
        [
            ("1T2025/a.csv", "1T2025/b.csv", True),
            ("2T2025/c.txt", "1T2025/b.csv", False),
        ],
    ),
    "stream_late_filings": (
        {
            "ledger_lines": rows(
                "file_path landed_at descricao",
                *(
                    ("1T2025", EARLY, CLAIM_DESCRIPTION),
                    ("1T2025", EARLY, CLAIM_DESCRIPTION),
                    ("1T2025", LATE, None),
                ),
                *(
                    ("3T2025", LATE, CLAIM_DESCRIPTION),
                    ("untagged", LATE, CLAIM_DESCRIPTION),
                ),
                vl_saldo_final="3",
            )
        },
        "*",
        [
            (EARLY.date(), 2025, 1, 2, 6, 91, False),
            (LATE.date(), 2025, 1, 1, 0, 92, True),
            (LATE.date(), 2025, 3, 1, 3, -91, False),
        ],
    ),
    "stream_latest_balances": (
        {
            "ledger_lines": rows(
                "cd_conta_contabil file_path landed_at vl_saldo_final",
                *(("1", "1T2025 a", LATE, "words"), ("1", "1T2025 b", EARLY, "9")),
                *(
                    ("2", "1T2025 a", EARLY, "9"),
                    ("2", "1T2025 b", EARLY, "2"),
                    ("2", "1T2025 b", EARLY, "1"),
                ),
                ("", "1T2025 a", EARLY, "9"),
                reg_ans=" 7",
            )
        },
        "*",
        [
            ("7", 2025, 1, "1", 0, "1T2025 a", LATE),
            ("7", 2025, 1, "2", 2, "1T2025 b", EARLY),
        ],
    ),
    "stream_validate_enrich": (
        {
            "registry_rows": rows(
                "cnpj registro_operadora uf",
                (A, "1", "RJ"),
                (A, "2", "SP"),
                (B, "", "MG"),
            ),
            "staged_expenses": rows(
                "cnpj razao_social valor_despesas",
                *(
                    (A, "n", "1"),
                    (B, "n", "1"),
                    (C, "n", "1"),
                    (A, "n", "0"),
                    (None, "", "1"),
                ),
            ),
        },
        "row_seq outcome motivo registro_ans uf",
        [
            *(
                (1, "enriched", None, "2", "SP"),
                (2, "unmatched", None, None, "MG"),
                (3, "unmatched", None, None, None),
            ),
            (4, "invalid", "VALOR_NAO_POSITIVO", None, None),
            (5, "invalid", "CNPJ_INVALIDO;RAZAO_SOCIAL_VAZIA", None, None),
        ],
    ),
    "stream_expense_upserts": (
        {
            "stored_operators": OPERATORS,
            "stored_expenses": expenses((A, 2025, 1, 1), (A, 2025, 2, 2)),
            "staged_expenses": rows(
                STAGED_COLUMNS,
                *(
                    (A, "first", "2025", "1", "9"),
                    (A, "second", "2025", "1", "8"),
                    (A, "bad", "2025", "1", "-1"),
                ),
                *(
                    (B, "new", "2100", "4", "3"),
                    (B, "far", "2101", "1", "3"),
                    (D, "orphan", "2025", "1", "3"),
                ),
            ),
        },
        "*",
        [
            (A, 2025, 1, "second", 8, 2),
            (A, 2025, 2, "2T2025", 2, None),
            (B, 2100, 4, "new", 3, 4),
        ],
    ),
    "stream_operator_upserts": (
        {
            "stored_operators": OPERATORS,
            "registry_rows": rows(
                "cnpj razao_social data_registro_ans",
                *(
                    (A, "same day", "2020-01-01"),
                    (A, "again", "01/01/2020"),
                    (B, "undated", None),
                ),
                *(
                    (C, "older", "2019-12-31"),
                    (D, "first", None),
                    (D, "second", None),
                    (A, " ", "2030-01-01"),
                ),
            ),
        },
        "cnpj razao_social uf source_row_seq",
        [
            (A, "again", None, 2),
            (B, "Beta", "SP", None),
            (C, "Gama", None, None),
            (D, "first", None, 5),
        ],
    ),
}


@pytest.fixture(scope="module")
def folder_of(tmp_path_factory):
    def write_tables(tables: dict[str, list[dict]]) -> str:
        data_dir = tmp_path_factory.mktemp("example")
        for name, records in tables.items():
            pq.write_table(
                pa.Table.from_pylist(records, to_arrow_schema(TABLE_SCHEMAS[name])),
                data_dir / f"{name}.parquet",
            )
        return str(data_dir)

    return write_tables


@pytest.fixture(scope="module")
def results(request, spark, folder_of):
    data_dirs = {name: folder_of(tables) for name, (tables, _, _) in EXAMPLES.items()}

    def run_query(name: str) -> list:
        return (
            QUERIES[name](spark, data_dirs[name])
            .select(*EXAMPLES[name][1].split())
            .collect()
        )

    with started_together(request, run_query) as futures:
        yield futures


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name][2])


def test_balance_breaks_tolerance_is_configurable(spark, folder_of):
    breaks_df = QUERIES["balance_breaks"](
        spark, folder_of({"ledger_lines": BALANCES}), tolerance=Decimal(0)
    )
    assert_same_rows(
        breaks_df.select("trimestre", "difference"), [(2, 1), (3, Decimal("-1.01"))]
    )


def test_unchecked_copy_is_validated_against_warehouse_constraints(spark, folder_of):
    rows_by_table = {
        "operators": [*OPERATORS, OPERATORS[0]],
        "expenses": expenses((D, 2025, 5, 1)),
        "summaries": [],
    }
    data_dir = folder_of(
        {f"unchecked_{name}": records for name, records in rows_by_table.items()}
    )
    checks_df = QUERIES["unchecked_copy_integrity"](spark, data_dir)
    violations_df = checks_df.where("violations > 0").select("rule", "violations")
    assert_same_rows(
        violations_df,
        [("key_is_unique", 2), ("quarter_is_1_to_4", 1), ("operator_exists", 1)],
    )
