"""Classify claims accounts by description alone, for files that have no account codes.

The keyword rule misses abbreviations and typos and misclassifies promotional events as claims. Lines that do have
a code provide the labels for a naive Bayes model on character n-grams, trained in a single pass. The ledger is first
aggregated to distinct descriptions weighted by count, so features are computed once per description.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, count, count_if, lit, regexp_extract_all

from quarterbook.functions.claims import (
    CLAIM_KEYWORDS,
    CLAIMS_ACCOUNT_PREFIX,
    EXPENSE_KEYWORD,
    is_claim,
)
from quarterbook.functions.text import normalize_key
from quarterbook.jobs import JobResult, publishing
from quarterbook.operators.latest import in_periods, get_latest_periods
from quarterbook.plans.claims import with_period
from quarterbook.schemas import PERIOD_COLUMNS
from quarterbook.sinks.tables import write_table
from quarterbook.storage.versions import write_report
from quarterbook.storage.workspace import materialize, run_concurrently

SEQUENCE_LENGTH = 5
NUM_HASHED_FEATURES = 2**17


def count_lines_by_description(lines: DataFrame) -> DataFrame:
    """Count lines per period and description: in total, with a claims account code, and with any other code."""
    account_code = col("cd_conta_contabil")
    return (
        with_period(lines.filter("descricao != ''"))
        .groupBy(*PERIOD_COLUMNS, "descricao")
        .agg(
            count("*").alias("line_count"),
            count_if(account_code.startswith(CLAIMS_ACCOUNT_PREFIX)).alias("claims"),
            count_if(
                ~account_code.startswith(CLAIMS_ACCOUNT_PREFIX) & (account_code != "")
            ).alias("others"),
        )
    )


def fit(counts: DataFrame) -> PipelineModel:
    """Train the classifier on ``count_lines_by_description`` output.

    The keywords are added as one seed example, so a model can be fitted even without labelled data.
    """
    labelled = counts.selectExpr(
        "descricao", "stack(2, 1D, claims, 0D, others) AS (label, weight)"
    )
    keywords = " ".join((EXPENSE_KEYWORD, *CLAIM_KEYWORDS))
    seed_examples = counts.sparkSession.range(1).selectExpr(
        f"stack(2, '{keywords}', 1D, 1L, '', 0D, 1L)"
    )
    stages = [
        HashingTF(
            inputCol="sequences",
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
            binary=True,
        ),
        NaiveBayes(weightCol="weight"),
    ]
    return Pipeline(stages=stages).fit(
        _with_char_ngrams(labelled.filter("weight > 0").union(seed_examples))
    )


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the probability that each ``descricao`` is a claims account as ``score``, and the ``predicted`` label."""
    scored = model.transform(_with_char_ngrams(df))
    scored = scored.select(
        *df.columns, vector_to_array("probability")[1].alias("score")
    )
    return scored.withColumn("predicted", col("score") >= 0.5)


def backtest(lines: DataFrame, output_dir: str) -> JobResult:
    """Train on all but the latest quarter and score that held-out quarter's descriptions.

    Publishes the ``model``, the ``predictions``, and the accuracy of both the model and the keyword rule on the
    quarter's lines that have an account code.
    """
    spark = lines.sparkSession
    with publishing(spark, output_dir) as path:
        counts = materialize(count_lines_by_description(lines))
        held_out = in_periods(get_latest_periods(counts, 1))
        model = fit(counts.filter(~held_out))
        scored = score(
            model, counts.filter(held_out).withColumn("keyword_match", is_claim())
        )
        predictions, _ = run_concurrently(
            spark,
            lambda: write_table(scored, f"{path}/predictions"),
            lambda: model.save(f"{path}/model"),
        )
        accuracies = predictions.selectExpr(
            "try_divide(sum(IF(predicted, claims, others)), sum(claims + others)) AS model_accuracy",
            "try_divide(sum(IF(keyword_match, claims, others)), sum(claims + others)) AS keyword_accuracy",
        )
        report = accuracies.first().asDict()
        write_report(spark, path, report)
        return JobResult(
            path, predictions.drop(*PERIOD_COLUMNS, "claims", "others"), report
        )


def _with_char_ngrams(df: DataFrame) -> DataFrame:
    """Add the overlapping character n-grams of the normalised description, padded with start and end markers."""
    padded = concat(lit("^"), normalize_key("descricao"), lit("$"))
    return df.withColumn(
        "sequences", regexp_extract_all(padded, lit(f"(?=(.{{{SEQUENCE_LENGTH}}}))"), 1)
    )
