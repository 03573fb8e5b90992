"""Edge-case tests for the audits and reports, using small synthetic datasets."""

from datetime import date, datetime
from decimal import Decimal

from quarterbook.plans import (
    accounts,
    audits,
    claims,
    market,
    matching,
    registry,
    series,
)
from tests.support import assert_same_rows, table

ALFA = "00000001000136"


def ledger(spark, *lines):
    defaults = dict(
        file_path="1T2025.csv",
        reg_ans="7",
        descricao="Despesa com eventos",
        landed_at=datetime(2025, 5, 1),
    )
    rows = (
        defaults | dict(cd_conta_contabil=code, vl_saldo_final=value) | overrides
        for code, value, overrides in lines
    )
    return table(spark, "ledger_lines", rows)


def make_stored_expenses(spark, *rows):
    records = (
        dict(cnpj=cnpj, ano=ano, trimestre=q, valor_despesas=Decimal(value))
        for cnpj, ano, q, value in rows
    )
    return table(
        spark,
        "stored_expenses",
        (row | {"razao_social": f"filed in {row['ano']}"} for row in records),
    )


def test_finds_parent_accounts_across_missing_levels_and_long_codes(spark):
    lines = [
        ("4", "100", {}),
        ("4", "100", {}),
        ("4111", "1", {}),
        ("4111", "2", {}),
        ("", "4", {}),
        (None, "8", {}),
    ]
    lines += [
        ("5" * 200_000, "1000", {}),
        ("5" * 200_001, "16", {}),
        ("41110", "32", {"descricao": "Receita"}),
    ]
    assert_same_rows(
        accounts.compute_leaf_totals(ledger(spark, *lines)),
        [("7", 2025, 1, 1231, 31, 3)],
    )


def test_resubmissions_keep_latest_record_and_break_ties_by_max_path_then_amount(spark):
    later = {"landed_at": datetime(2025, 6, 1)}
    other_file = {"file_path": "1T2025_b.csv"}
    lines = [
        ("a", "900", {}),
        ("a", "x", later),
        ("b", "90", {}),
        ("b", "10", other_file),
    ]
    lines += [("c", "1", {}), ("c", "2", {}), ("", "4", {}), (None, "4", {})]
    assert_same_rows(
        accounts.find_resubmissions(ledger(spark, *lines)),
        [("7", 2025, 1, 3, 1011, 20)],
    )


def test_quarter_expense_requires_previous_quarter_balance(spark):
    balances = {"4T2024": "50", "1T2025": "10", "2T2025": "8", "4T2025": "40"}
    ledger_df = ledger(
        spark,
        *(("41", value, {"file_path": period}) for period, value in balances.items()),
    )
    flow_df = claims.compute_quarterly_flow(
        claims.compute_claims_totals(claims.claims_lines(ledger_df))
    )
    assert_same_rows(
        flow_df.select("closing_balance", "quarter_expense"),
        [(50, None), (10, 10), (8, -2), (40, None)],
    )


def test_suggests_only_ids_that_differ_by_padding(spark):
    ledger_df = ledger(
        spark,
        *(
            ("41", "1", {"reg_ans": filer})
            for filer in ("07", "8", "9", "00", " ", None)
        ),
    )
    registry_df = table(
        spark,
        "registry_rows",
        (
            {"registro_operadora": reg_id}
            for reg_id in ("7", "007", "8 ", "9", "0", "", None)
        ),
    )
    unregistered_df = audits.find_unregistered_filers(
        claims.compute_claims_totals(claims.claims_lines(ledger_df)), registry_df
    )
    expected = [("07", "007"), ("8", "8 "), ("00", None), ("", None), (None, None)]
    assert_same_rows(unregistered_df.select("reg_ans", "suggested_id"), expected)


def test_filing_gaps_span_year_boundaries_and_extend_to_latest_period(spark):
    expenses_df = make_stored_expenses(
        spark, ("a", 2023, 3, 1), ("a", 2024, 2, 1), ("b", 2025, 1, 1)
    )
    assert_same_rows(
        series.find_filing_gaps(expenses_df),
        [("a", 2023, 4, 2024, 1, 2, False), ("a", 2024, 3, 2025, 1, 3, True)],
    )


def test_amount_at_threshold_is_not_an_outlier(spark):
    amounts = {
        "edge": [9, 9, 10, 10, 11, 11, 15],
        "over": [9, 9, 10, 10, 11, 11, "15.00001"],
        "flat": [2] * 5 + [1],
    }
    rows = [
        (cnpj, 2000 + n, 1, value)
        for cnpj in amounts
        for n, value in enumerate(amounts[cnpj])
    ]
    outliers_df = series.find_outliers(make_stored_expenses(spark, *rows)).select(
        "cnpj", "median_amount", "median_deviation", "direction"
    )
    assert_same_rows(
        outliers_df, [("over", 10.0, 1.0, "high"), ("flat", 2.0, 0.0, "low")]
    )


def test_as_of_join_uses_registration_effective_at_quarter_end(spark):
    registrations = [
        ("31/03/2024", "rj"),
        ("2024-03-31", "sp"),
        ("2024-07-01", "ba"),
        (None, "mg"),
    ]
    rows = (
        dict(row_seq=n, cnpj=ALFA, data_registro_ans=day, uf=uf)
        for n, (day, uf) in enumerate(registrations)
    )
    expenses_df = make_stored_expenses(
        spark,
        (ALFA, 2023, 4, 1),
        (ALFA, 2024, 1, 1),
        (ALFA, 2024, 2, 1),
        (ALFA, 2024, 3, 1),
    )
    joined_df = registry.join_registry_as_of_quarter(
        expenses_df, table(spark, "registry_rows", rows)
    )
    march, july = date(2024, 3, 31), date(2024, 7, 1)
    expected = [(4, None, None), (1, march, "SP"), (2, march, "SP"), (3, july, "BA")]
    assert_same_rows(joined_df.select("trimestre", "valid_from", "uf"), expected)


def test_unregistered_operator_falls_back_to_filed_names(spark):
    expenses_df = make_stored_expenses(spark, ("a", 2023, 1, 5), ("a", 2024, 1, 5))
    empty_operators_df = table(spark, "stored_operators", [])
    top_operators = (
        market.statistics(expenses_df, empty_operators_df).first().top_operadoras
    )
    assert top_operators == [("a", "filed in 2023", 5), ("a", "filed in 2024", 5)]
    assert_same_rows(
        market.compute_market_shares(expenses_df, empty_operators_df),
        [("a", "filed in 2024", 10, 2, 1, 1.0, 1.0)],
    )


def test_totals_can_exceed_amount_precision(spark):
    max_amount = Decimal("9999999999999.99999")
    totals_df = market.compute_quarterly_totals(
        make_stored_expenses(
            spark, *((str(cnpj), 2025, 1, max_amount) for cnpj in range(20))
        )
    )
    assert totals_df.first().total_despesas == 20 * max_amount


def test_fuzzy_match_finds_nearest_among_near_identical_names(spark):
    name_expr = "concat('OPERADORA ', substr(md5(string(id)), 1, 9), ' DE PLANOS DE SAÚDE LTDA')"
    operators_df = spark.range(3_000).selectExpr(
        "lpad(string(id), 14, '0') AS cnpj", f"{name_expr} AS razao_social"
    )
    misspelled_df = operators_df.selectExpr(
        "'9' || cnpj AS cnpj",
        "overlay(lower(razao_social), 'ç', 14, 2) AS razao_social",
    )
    matches_df = matching.match_nearest_names(misspelled_df, operators_df)
    assert (
        matches_df.filter("cnpj = '9' || matched_cnpj AND distance = 2").count()
        == 3_000
    )
