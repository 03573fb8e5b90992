"""Queries that run each corpus operator with its production parameters, given a Spark session and a data directory.

Each query reads all of ``documents.parquet`` and returns one row per document. When an operator outputs text,
a list of IDs or a list of spans, the query returns a digest of that output.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    expr,
    lit,
    octet_length,
    sha2,
    size,
    substring_index,
    to_json,
)

from quarterbook.llm import (
    byte_bpe,
    class_model,
    exact_dedup,
    licenses,
    mixing,
    personal_data,
    quality_classifier,
    quality_rules,
    simhash,
    suffix_dedup,
)
from quarterbook.llm.corpus import store, text_or_empty
from quarterbook.llm.span_kinds import HIGH_CONFIDENCE_MATCHERS
from quarterbook.storage.folders import escape_glob

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

MIX_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MIX_MAX_PASSES = 2

# Documents scoring at or above this threshold are classified as good quality.
MIN_QUALITY_SCORE = 0.3


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``name.parquet``, which may be a file or a directory, from ``data_dir``."""
    return spark.read.parquet(f"{escape_glob(str(data_dir))}/{name}.parquet")


def plan_production_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix of 1.5x the corpus word count, with source weights cycling 5, 2, 1 and at most two passes each."""
    return mixing.plan_mix(
        docs, mixing.cycle_weights(*MIX_WEIGHTS), MIX_SHARE, MIX_MAX_PASSES
    )


def tokenize_round_trip(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Replace ``text`` with token ``ids``, adding ``n_tokens`` and digests of the IDs and the decoded bytes.

    The vocabulary is loaded from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable.
    """
    vocab_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocab_dir:
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {RANK_FILE}"
        )
    ranks = byte_bpe.read_ranks(os.path.join(vocab_dir, RANK_FILE))
    summary_cols = {
        "n_tokens": size("ids").cast("long"),
        "ids_sha256": sha2(
            substring_index(substring_index(to_json("ids"), "[", -1), "]", 1), 256
        ),
        "decoded_sha256": sha2("decoded", 256),
    }
    return (
        byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
        .withColumns(summary_cols)
        .drop("decoded")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of the high-confidence spans."""
    docs = read_corpus_table(spark, data_dir)
    spans_df = personal_data.find_spans(docs, personal_data.train(docs))
    return spans_df.withColumn(
        "base", expr("filter(spans, span -> span.certain)")
    ).select(
        "doc_id",
        *(
            expr(
                f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in HIGH_CONFIDENCE_MATCHERS
        ),
        sha2(_format_spans("base"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
    )


def quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it is kept based on the weighted rule votes."""
    docs_with_signals = quality_rules.with_signals(read_corpus_table(spark, data_dir))
    signals = store(docs_with_signals.select("doc_id", *quality_rules.SIGNALS))
    return quality_rules.with_quality_predictions(
        signals, quality_rules.fit_rules(signals)
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "probability"),
    )


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a class bigram model trained on six of seven folds."""
    docs = read_corpus_table(spark, data_dir).select(
        "doc_id", "text", _in_fold(7, 2).alias("held_out")
    )
    model = class_model.train(docs.filter("NOT held_out"))
    scored_df = class_model.score(docs, model).withColumn(
        "train_tokens", lit(model.n_tokens).cast("long")
    )
    return scored_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded bytes."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return tokenize_round_trip(docs, tokenizer_dir).drop("ids")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 100+ bytes and return per-document counts and a digest of the remaining text."""
    return suffix_dedup.remove_duplicate_substrings(
        read_corpus_table(spark, data_dir)
    ).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        expr(
            "aggregate(removed, 0L, (total, run) -> total + run.end - run.start) AS n_removed"
        ),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels from exact-phrase and template matches, with the best containment score."""
    return licenses.scan_licenses(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(places)) AS n_base",
        "bigint(array_min(places.word)) AS first_word",
        "bigint(array_max(places.word)) AS last_word",
        "array_join(sort_array(array_distinct(places.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality, from a classifier trained on four of five label folds."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(5, 0)
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    scored_df = quality_classifier.score(docs, quality_classifier.train(docs, labels))
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.find_near_duplicates(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "group_size",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the production mix samples from each document, with its source's size and target."""
    return plan_production_mix(read_corpus_table(spark, data_dir)).taken()


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group, ignoring whitespace."""
    return exact_dedup.find_exact_duplicates(
        read_corpus_table(spark, data_dir)
    ).selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def _in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null IDs."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _format_spans(spans_col: str) -> Column:
    return expr(
        f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    )
