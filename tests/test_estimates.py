"""Test approximate aggregations against exact results and models against held-out data."""

import math
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql.functions import col, lit, when

from quarterbook.functions.text import digits_only
from quarterbook.models import forecast, segments, wording
from quarterbook.operators.latest import in_periods, get_latest_periods
from quarterbook.plans import claims
from quarterbook.plans.matching import (
    MATCH_FEATURE_WEIGHTS,
    MIN_LINK_MARGIN,
    MIN_LINK_SCORE,
    find_best_candidates,
    link_registrations,
)
from quarterbook.queries import audits
from quarterbook.queries.fragments_sql import LEDGER_CTES, strip_whitespace
from quarterbook.sources.tables import read_table, read_tables
from tests.support import assert_same_rows, run_sql, table


def run_exact_query(data_dir: str, sql: str) -> list[tuple]:
    return run_sql(data_dir, f"WITH {LEDGER_CTES} {sql}")[1]


def series(spark, amounts_by_operator):
    rows = [
        dict(
            cnpj=str(cnpj),
            razao_social="A",
            ano=2020 + n // 4,
            trimestre=n % 4 + 1,
            valor_despesas=Decimal(value),
        )
        for cnpj, amounts in enumerate(amounts_by_operator)
        for n, value in enumerate(amounts)
    ]
    return table(spark, "stored_expenses", rows)


def test_approx_quantiles_are_within_rank_error_tolerance(spark, rough_dir):
    sql = "SELECT ano, trimestre, list(parsed ORDER BY parsed) FROM claims WHERE parsed IS NOT NULL GROUP BY ALL"
    amounts = {row[:2]: row[2] for row in run_exact_query(rough_dir, sql)}
    rows = audits.approx_claims_quantiles(spark, rough_dir).collect()
    assert {row[:2]: row.line_count for row in rows} == {
        period: len(values) for period, values in amounts.items()
    }
    for row in rows:
        values, count = amounts[row[:2]], row.line_count
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = math.floor((quantile - 0.002) * count)
            max_rank = min(math.ceil((quantile + 0.002) * count) + 1, count)
            assert (
                float(values[min_rank - 1]) <= estimate <= float(values[max_rank - 1])
            )


def test_approx_cardinalities_are_within_five_percent(spark, rough_dir):
    counts = ", ".join(
        f"count(DISTINCT nullif({name}, ''))"
        for name in ("reg_ans", "cd_conta_contabil", "descricao")
    )
    sql = f"SELECT ano, trimestre, count(*), {counts} FROM lines GROUP BY ROLLUP (ano, trimestre)"
    expected = {
        row[:3]: pytest.approx(row[3:], rel=0.05)
        for row in run_exact_query(rough_dir, sql)
    }
    assert {
        row[:3]: row[3:]
        for row in audits.approx_ledger_cardinalities(spark, rough_dir).collect()
    } == expected


def test_frequent_values_include_all_above_one_percent_and_none_below_half_percent(
    spark, rough_dir
):
    sql = " UNION ALL ".join(
        f"SELECT '{name}', {strip_whitespace(name)} AS found, count(*) FROM ledger_lines WHERE found <> '' GROUP BY ALL"
        for name in ("reg_ans", "descricao")
    )
    counts = {row[:2]: row[2] for row in run_exact_query(rough_dir, sql)}
    total = read_table(spark, rough_dir, "ledger_lines").count()
    rows = audits.approx_frequent_values(spark, rough_dir).collect()
    assert {row[:2] for row in rows} >= {
        value for value, count in counts.items() if count >= total / 100
    }
    for row in rows:
        assert row.total_lines == total and counts[row[:2]] >= total / 200
        assert abs(row.estimated_lines - counts[row[:2]]) <= total / 200


def test_forecast_beats_naive_baseline_without_target_leakage(
    spark, sample_dir, tmp_path
):
    expenses = read_table(spark, sample_dir, "stored_expenses")
    result = forecast.backtest(expenses, str(tmp_path))
    assert result.report["model_error"] <= 0.9 * result.report["previous_amount_error"]

    is_latest = in_periods(get_latest_periods(expenses, 1))
    masked_df = expenses.withColumn(
        "valor_despesas", when(is_latest, 1).otherwise(col("valor_despesas"))
    )
    masked_result = forecast.backtest(masked_df, str(tmp_path))
    assert_same_rows(
        masked_result.rows.drop("actual_amount"), result.rows.drop("actual_amount")
    )

    saved_model = LinearRegressionModel.load(f"{result.path}/model")
    forecast_df = forecast.predict_next_quarter(
        expenses.filter(~is_latest), saved_model
    ).join(result.rows, "cnpj", "left_semi")
    assert forecast_df.count() > 200
    backtest_df = result.rows.join(forecast_df, "cnpj", "left_semi")
    assert_same_rows(
        forecast_df.select("cnpj", "predicted_amount"),
        backtest_df.select("cnpj", "predicted_amount"),
    )
    assert_same_rows(
        forecast.predict_next_quarter(expenses.filter(~is_latest)).join(
            backtest_df, "cnpj", "left_semi"
        ),
        forecast_df,
    )


@pytest.mark.parametrize("amounts", [[[5, 9]], [[5] * 6, [5] * 2], [[5, 5, 7]]])
def test_forecast_equals_previous_amount_for_short_or_constant_series(
    spark, tmp_path, amounts
):
    assert_same_rows(
        forecast.backtest(series(spark, amounts), str(tmp_path)).rows,
        [("0", amounts[0][-1], 5, 5.0)],
    )


def test_clustering_assigns_operators_to_nearest_centroid(spark, sample_dir):
    segments_df = segments.cluster_peer_groups(
        read_table(spark, sample_dir, "stored_expenses")
    )
    features_sql = """
        SELECT cnpj, ln(avg(valor_despesas)), stddev_pop(valor_despesas) / avg(valor_despesas)
        FROM stored_expenses GROUP BY cnpj HAVING count(*) >= 4
    """
    assert_same_rows(segments_df.drop("segment"), run_sql(sample_dir, features_sql)[1])
    values = np.array(segments_df.drop("cnpj").collect())
    points = (values[:, :2] - values[:, :2].mean(0)) / values[:, :2].std(0)
    labels = values[:, 2].astype(int)
    centroids = np.array([points[labels == segment].mean(0) for segment in range(4)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert (distances[np.arange(len(points)), labels] - distances.min(1)).max() <= 0.02
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])


@pytest.mark.parametrize("levels", [[3], [3, 3], [3, 3, 9], [3] * 300 + [4, 5, 6]])
def test_cluster_count_matches_number_of_distinct_feature_vectors(spark, levels):
    segments_df = segments.cluster_peer_groups(
        series(spark, [[level] * 4 for level in levels])
    )
    expected = [
        (str(cnpj), 0.0, sorted(set(levels)).index(level))
        for cnpj, level in enumerate(levels)
    ]
    assert_same_rows(segments_df.drop("log_size"), expected)


def test_text_classifier_beats_keyword_baseline_without_label_leakage(
    spark, sample_dir, tmp_path
):
    lines = read_table(spark, sample_dir, "ledger_lines")
    result = wording.backtest(lines, str(tmp_path))
    sql = """
        SELECT descricao, cd_conta_contabil LIKE '41%' FROM lines WHERE descricao <> '' AND cd_conta_contabil <> ''
        AND ano * 4 + trimestre = (SELECT max(ano * 4 + trimestre) FROM lines)
    """
    predicted = dict(result.rows.select("descricao", "predicted").collect())
    accuracy = np.mean(
        [predicted[text] == label for text, label in run_exact_query(sample_dir, sql)]
    )
    assert result.report["model_accuracy"] == pytest.approx(accuracy)
    assert accuracy >= 0.97 > result.report["keyword_accuracy"]

    dated_df = claims.with_period(lines)
    masked_account = when(in_periods(get_latest_periods(dated_df, 1)), "9").otherwise(
        col("cd_conta_contabil")
    )
    masked_result = wording.backtest(
        dated_df.withColumn("cd_conta_contabil", masked_account), str(tmp_path)
    )
    assert_same_rows(masked_result.rows, result.rows)

    # Synthetic descriptions with deliberate typos.
    unseen_cases = {
        "Desp. c/ evntos de consultas": True,
        "Despesas com eventos promocionas": False,
    }
    saved_model = PipelineModel.load(f"{result.path}/model")
    scored_df = wording.score(
        saved_model, spark.createDataFrame(zip(unseen_cases), ["descricao"])
    )
    assert dict(scored_df.select("descricao", "predicted").collect()) == unseen_cases


def test_linkage_precision_and_recall_with_name_and_ids_masked(spark, sample_dir):
    registry, operators = read_tables(
        spark, sample_dir, "registry_rows", "stored_operators"
    )
    known_df = registry.withColumn("cnpj", digits_only("cnpj")).join(
        operators, "cnpj", "left_semi"
    )
    ground_truth = dict(known_df.select("row_seq", "cnpj").collect())
    masked_df = known_df.withColumns(
        dict.fromkeys(("cnpj", "registro_operadora", "razao_social"), lit("withheld"))
    )
    excluded_cnpjs = set(sorted(set(ground_truth.values()))[::5])
    links = link_registrations(
        masked_df, operators.filter(~col("cnpj").isin(excluded_cnpjs))
    ).collect()
    assert len(links) == len(ground_truth)
    true_positives = sum(row.matched_cnpj == ground_truth[row.row_seq] for row in links)
    assert true_positives >= 0.99 * sum(row.decision == "linked" for row in links)
    assert true_positives >= 0.95 * sum(
        cnpj not in excluded_cnpjs for cnpj in ground_truth.values()
    )


def test_linkage_requires_multiple_matching_features_and_score_margin(spark):
    # Synthetic companies and contacts.
    first = dict(cnpj="00000001000136", razao_social="Ágil Saúde Ltda")
    first |= dict(telefone="111", endereco_eletronico="a@a.example")
    second = dict(cnpj="00000002000180", razao_social="Beta")
    second |= dict(representante="Bo", logradouro="Rua B", numero="2", cep="2")
    rows = [
        dict(razao_social="AGIL SAUDE S/A", telefone="1-11"),
        dict(razao_social="Beta", cnpj="99999999999999"),
        first | second | dict(cnpj="isento", razao_social=None),
        dict(razao_social=None),
        first | dict(telefone="333", representante="Al"),
        dict(razao_social="Novo Nome", telefone="333", representante="AL"),
    ]
    registry = table(
        spark, "registry_rows", (row | {"row_seq": i} for i, row in enumerate(rows))
    )
    links = link_registrations(
        registry, table(spark, "stored_operators", [first, second])
    )
    expected = [
        (0, "linked", first["cnpj"]),
        (1, "unlinked", None),
        (2, "ambiguous", None),
        (3, "unlinked", None),
    ]
    assert_same_rows(
        links.select("row_seq", "decision", "matched_cnpj"),
        [*expected, (5, "linked", first["cnpj"])],
    )


def test_linkage_matches_operator_with_no_unique_feature(spark):
    # Synthetic companies and contacts.
    features = [dict(razao_social="A"), dict(telefone="1")]
    features += [dict(endereco_eletronico="a@a"), dict(logradouro="R", numero="1")]
    full_record = {
        name: value for feature in features for name, value in feature.items()
    }
    operators = [
        row | {"cnpj": f"1234567800010{n}"}
        for n, row in enumerate([*features, full_record, features[0] | dict(fax="9")])
    ]
    registry = table(
        spark,
        "registry_rows",
        [full_record | dict(row_seq=0), full_record | dict(row_seq=1, fax="9")],
    )
    links = link_registrations(registry, table(spark, "stored_operators", operators))
    assert (
        links.select("decision", "matched_cnpj", "score").collect()
        == [("linked", operators[4]["cnpj"], 14)] * 2
    )


def test_linkage_matches_brute_force_scoring(spark):
    rng = random.Random(6)
    features = dict(
        razao_social="name",
        telefone="phone",
        fax="fax",
        representante="representative",
        cep="postcode",
    )

    def make_random_record() -> dict:
        return {
            column: str(int(rng.expovariate(0.3)))
            for column in features
            if rng.random() < 0.8
        }

    operators = [make_random_record() | {"cnpj": f"12345678{i:06d}"} for i in range(30)]
    history = [
        make_random_record() | {"cnpj": rng.choice(operators)["cnpj"], "row_seq": -i}
        for i in range(1, 15)
    ]
    unmatched = [make_random_record() | {"row_seq": i} for i in range(200)]

    def compute_expected_link(row: dict) -> tuple:
        def score(cnpj: str) -> int:
            records = [
                record for record in operators + history if record["cnpj"] == cnpj
            ]
            matched = (
                name
                for name in features
                if name in row and any(rec.get(name) == row[name] for rec in records)
            )
            return sum(MATCH_FEATURE_WEIGHTS[features[name]] for name in matched)

        best, runner_up = sorted(
            (operator["cnpj"] for operator in operators), key=lambda cnpj: -score(cnpj)
        )[:2]
        margin_decision = (
            "linked"
            if score(best) - score(runner_up) >= MIN_LINK_MARGIN
            else "ambiguous"
        )
        decision = margin_decision if score(best) >= MIN_LINK_SCORE else "unlinked"
        return row["row_seq"], decision, best if score(best) else None, score(best)

    links = link_registrations(
        table(spark, "registry_rows", history + unmatched),
        table(spark, "stored_operators", operators),
    )
    assert_same_rows(
        links.select("row_seq", "decision", "best_candidate", "score"),
        map(compute_expected_link, unmatched),
    )


def test_find_best_candidates_avoids_join_explosion_on_skewed_values(spark):
    # A naive join on the shared value would produce 400 million pairs for each of the two features.
    kinds_df = spark.range(60_000).selectExpr(
        "id", "explode(array('phone', 'fax')) AS kind"
    )
    features_df = kinds_df.selectExpr(
        "*", "IF(id % 3 = 0, 'shared', string(id)) AS value"
    )
    best_df = find_best_candidates(
        features_df.withColumnRenamed("id", "row_seq"),
        features_df.withColumnRenamed("id", "candidate"),
    )
    assert_same_rows(
        best_df.groupBy("score", "runner_up").count(), [(6, 6, 20_000), (6, 0, 40_000)]
    )
