"""Pipeline that turns raw documents into a filtered, deduplicated, mixed and tokenized training corpus.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages except the
last preserve their input columns. Every stage supports empty input and null or duplicate ids. Extra columns are
passed through regardless of name, unless they collide with an output column of the last stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from quarterbook.llm import exact_dedup, quality_rules, simhash
from quarterbook.llm.corpus import scratch
from quarterbook.llm.queries import (
    plan_production_mix,
    read_corpus_table,
    tokenize_round_trip,
)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the weighted quality rules, including those with null or empty text."""
    return quality_rules.filter_documents(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows by text, ignoring whitespace. Keep the longest text, breaking ties by smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents linked by a SimHash Hamming distance of at most 3 and keep one row each, by smallest id."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, truncate or drop documents so that each source meets its target word count.

    Null counts as its own source. A document appears once per pass that samples words from it, so documents with no
    words are dropped. ``n_chars`` is recomputed from the resulting text.
    """
    mixed_df = plan_production_mix(docs).texts()
    if "n_chars" in docs.columns:
        return mixed_df.withColumn(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return mixed_df


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with token ids and a digest of the decoded text. Null or empty text has no tokens."""
    return tokenize_round_trip(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        with scratch(spark) as materialize:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
