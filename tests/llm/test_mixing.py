"""Tests for source mixing: the index permutation, shard assignment and output texts."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, lit

from quarterbook.llm import mixing
from tests.llm.made_corpus import documents
from tests.support import assert_same_rows, fail_first_attempt

SOURCES = ["hot"] * 120 + ["small"] * 10 + ["middle"] * 40 + ["unwanted"] * 10
TEXTS = [
    " \n".join(f"{doc_id}:{position}" for position in range(doc_id % 23))
    for doc_id in range(len(SOURCES))
]


def make_mix_plan(docs) -> mixing.MixPlan:
    weight = expr("map('hot', 1, 'small', 5, 'middle', 1)[source]")
    return mixing.plan_mix(
        docs, weight, share=0.8, max_passes=2, block_words=8, shard_blocks=40
    )


@pytest.fixture(scope="module")
def mix(spark):
    return make_mix_plan(documents(spark, TEXTS, source=SOURCES))


def test_permute_is_bijective_for_any_size_and_depends_on_key(spark):
    index_df = spark.sql(
        "SELECT size, explode(sequence(0, size - 1)) AS index FROM VALUES 1L, 2L, 7L, 1000L AS t(size)"
    )
    permuted_cols = (
        mixing.permute(col("index"), col("size"), lit(key)) for key in (1, 2)
    )
    rows = index_df.select("*", *permuted_cols).collect()
    assert sorted((size, first) for size, _, first, _ in rows) == sorted(
        row[:2] for row in rows
    )
    assert sum(len({index, first, second}) < 3 for _, index, first, second in rows) < 25


def test_blocks_match_texts_and_full_shards_mix_all_weighted_sources(mix):
    blocks = mix.blocks().collect()
    texts = mix.texts().collect()
    taken_rows = mix.taken().collect()
    word_counts = Counter(word for block in blocks for word in block.words)
    assert word_counts == Counter(word for row in texts for word in row.text.split())
    words_per_doc = Counter(
        int(word.partition(":")[0]) for word in word_counts.elements()
    )
    assert words_per_doc == Counter({row.doc_id: row.taken for row in taken_rows})

    repeats_by_source = {source: set() for source in SOURCES}
    for source, text in zip(SOURCES, TEXTS):
        repeats_by_source[source] |= {word_counts[word] for word in text.split()}
    assert repeats_by_source == {
        "hot": {0, 1},
        "small": {2},
        "middle": {1, 2},
        "unwanted": {0},
    }

    assert sorted(block[:2] for block in blocks) == [
        divmod(position, 40) for position in range(len(blocks))
    ]
    assert sum(len(block.words) != 8 for block in blocks) <= 5
    full_shards = range(len(blocks) // 40)
    assert all(
        len({block.source for block in blocks if block.shard == shard}) == 3
        for shard in full_shards
    )


def test_mix_is_deterministic_under_repartitioning_and_task_retries(spark, mix):
    assert_same_rows(
        make_mix_plan(fail_first_attempt(mix.docs.repartition(3))).taken(), mix.taken()
    )
