"""Exact deduplication, using a three-stage aggregation so that large duplicate groups cannot overload a task.

Each task first reduces its local duplicates to one winner per text. The winners are then aggregated in salted groups,
and finally across salts. The text itself is part of the grouping key at every stage, so hash collisions cannot cause
false matches. Digests only select candidates for comparison: a text with a unique digest is never shuffled.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    when,
)

from quarterbook.llm.corpus import (
    WHITE_SPACE,
    join_by_size,
    join_skewed,
    document_key,
    filter_kept_documents,
    store,
    text_or_empty,
)

# Per text, the final stage receives at most NUM_SALTS rows, and each salted group one row per NUM_SALTS input tasks.
NUM_SALTS = 1024


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    for character in WHITE_SPACE:
        text = replace(text, lit(character))
    return text


def sha256(content: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the UTF-8 encoded text."""
    return unhex(sha2(content, 256))


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = without_white_space,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Return ``key``, ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for every row.

    Texts are duplicates if they are identical after ``normalise``, so by default null, empty and blank texts form one
    group. Exactly one row per group is kept: the one with the most code points before normalisation, with ties broken
    by smallest ID, nulls last. Identical rows all count towards the group size, but only one of them is kept.
    """
    content = normalise(text_or_empty())
    row_id = monotonically_increasing_id().alias("row_no")
    doc_digests = store(
        docs.select(document_key(), digest(content).alias("digest"), row_id)
    )
    duplicate_digests = store(
        doc_digests.groupBy("digest").count().filter("count > 1").select("digest")
    )
    candidate_keys = (
        join_skewed(doc_digests, duplicate_digests, "digest", "left_semi")
        .groupBy("key", "digest")
        .agg(_min_column("row_no"))
    )
    candidates = join_by_size(
        docs.select(document_key(), "text"), store(candidate_keys), "key", "inner"
    ).select(
        "digest",
        content.alias("content"),
        struct(-length(text_or_empty()), "key", "row_no").alias("winner"),
    )
    groups = _aggregate_duplicates(candidates)

    winners = store(groups.drop("content"))
    if winners.groupBy("digest").count().filter("count > 1").isEmpty():
        # Comparing the texts found no hash collisions, so the digest is a safe join key.
        annotated = join_skewed(doc_digests, winners, "digest")
    else:
        group_members = join_skewed(
            candidates.select("winner.key", "content"), store(groups), "content"
        )
        annotated = join_skewed(
            doc_digests,
            store(group_members.select("key", "winner", "copies").distinct()),
            "key",
        )

    is_unique = col("copies").isNull()
    return annotated.select(
        "key",
        "key.doc_id",
        when(is_unique, col("key.doc_id"))
        .otherwise(col("winner.key.doc_id"))
        .alias("keep_id"),
        coalesce("copies", lit(1)).alias("group_size"),
        (is_unique | (col("row_no") == col("winner.row_no"))).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: Callable[[Column], Column] = without_white_space
) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, with all their columns unchanged."""
    return filter_kept_documents(docs, find_exact_duplicates(docs, normalise))


def _aggregate_duplicates(candidates: DataFrame) -> DataFrame:
    """Return one row per distinct content, with its ``winner`` and its number of ``copies``.

    Each task uses a single salt, so the partial aggregation before the first shuffle deduplicates locally.
    """
    salted = candidates.withColumn("salt", spark_partition_id() % NUM_SALTS)
    salted_groups = salted.groupBy("digest", "salt", "content").agg(
        _min_column("winner"), count("*").alias("copies")
    )
    return salted_groups.groupBy("digest", "content").agg(
        _min_column("winner"), F.sum("copies").alias("copies")
    )


def _min_column(name: str) -> Column:
    return F.min(name).alias(name)
