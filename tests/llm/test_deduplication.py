"""Tests for exact, near-duplicate and substring deduplication."""

import random
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quarterbook.llm import corpus, exact_dedup, simhash, suffix_dedup, suffix_ranks
from quarterbook.operators import lookup
from tests.llm import brute_force as plain
from tests.llm.made_corpus import documents
from tests.support import assert_same_rows, fail_first_attempt, settings

# Force multiple sorted partitions, each with multiple Arrow batches, even for small inputs.
MANY_TASKS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    "spark.sql.shuffle.partitions": "5",
}


def test_exact_dedup_handles_hash_collisions(spark):
    docs_df = documents(spark, ["ab", "a b", "cd", "c d ", "ef", "xyz", "c  d"])
    result_df = exact_dedup.find_exact_duplicates(docs_df, digest=F.length).select(
        "doc_id", "keep_id", "group_size"
    )
    assert_same_rows(
        result_df,
        [(0, 1, 2), (1, 1, 2), (2, 3, 3), (3, 3, 3), (4, 4, 1), (5, 5, 1), (6, 3, 3)],
    )


def test_exact_dedup_handles_skew_and_task_retries_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "HOT_KEY_ROWS", 100)
    docs_df = spark.range(0, 9_000, 1, 6).selectExpr(
        "id AS doc_id", "IF(id % 3 = 1, 'same', string(id)) AS text"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        deduplicated = exact_dedup.drop_exact_duplicates(
            fail_first_attempt(docs_df)
        ).collect()
    assert sorted(row.doc_id for row in deduplicated) == [
        doc_id for doc_id in range(9_000) if doc_id % 3 != 1 or doc_id == 1
    ]


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_simhash_components_match_brute_force(spark, distance):
    rng = random.Random(distance)
    fingerprints = {0, 7, 2**64 - 1, 2**64 - 8, 2**63}
    for _ in range(150):
        value = rng.getrandbits(64)
        for _ in range(3):
            fingerprints.add(
                value := value
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            )
    signed = np.array(list(fingerprints), np.uint64).view(np.int64)
    edges = simhash.link_fingerprints(
        spark.createDataFrame(pa.table({"fingerprint": signed})), distance
    ).collect()
    nodes = set(signed.tolist())
    assert plain.connected_components(nodes, edges) == plain.connected_components(
        nodes, plain.near_duplicate_pairs(nodes, distance)
    )


def test_hot_key_gets_same_rank_across_partitions(spark):
    df = spark.range(1_000).selectExpr(
        "IF(id % 4 > 0, 500, id DIV 6 * 6) AS value", "id AS stretch", "0 AS offset"
    )
    with settings(spark, MANY_TASKS_CONF):
        ranked = suffix_ranks.rank_by_key(
            df.withColumn("copy", col("value")), ["value"], keep_unique=True
        ).collect()
    ranked.sort(key=lambda row: (row.copy, row.stretch))
    groups = [list(group) for _, group in groupby(ranked, lambda row: row.copy)]
    assert len(ranked) == 1_000
    assert all(len({row.rank for row in group}) == 1 for group in groups)
    assert all(
        [row.first for row in group] == [True] + [False] * (len(group) - 1)
        for group in groups
    )
    assert all(
        previous[0].rank < current[0].rank for previous, current in pairwise(groups)
    )


@pytest.mark.parametrize(
    ("length", "anchor_shares"),
    [(13, ()), (11, (0.5, 0.9))],
    ids=["every byte", "reduced"],
)
def test_prefix_doubling_dedup_matches_brute_force(
    spark, monkeypatch, length, anchor_shares
):
    monkeypatch.setattr(suffix_ranks, "MAX_FIRST_BYTES", 3)
    monkeypatch.setattr(suffix_dedup, "STRETCH_WINDOWS", 32)
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("aabbé", k=rng.randint(0, 120))) for _ in range(40)
    ] + ["ab" * 50, "a" * length]
    with settings(spark, MANY_TASKS_CONF):
        actual = suffix_dedup.remove_duplicate_substrings(
            documents(spark, texts), length, anchor_shares
        ).collect()
    ranges = plain.removed_ranges([text.encode() for text in texts], length)
    assert 10 < sum(map(bool, ranges)) < len(texts)
    expected = [
        (i, text, ranges[i], plain.remove_ranges(text.encode(), ranges[i]))
        for i, text in enumerate(texts)
    ]
    assert_same_rows(actual, expected)
