"""Tests for the corpus pipeline: chained stages on edge-case documents, and an end-to-end run on empty input."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from quarterbook.llm import queries
from tests.llm import brute_force as plain
from tests.support import UNSCALABLE_PLAN_PATTERN, physical_plan

PYTHON_OPERATOR_PATTERN = re.compile("Python|Pandas|Arrow")


@pytest.fixture(scope="module")
def plans(spark):
    """Capture the physical plan of every DataFrame written while this module runs."""
    df_class, captured = type(spark.range(0)), []
    get_writer = df_class.write.fget
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class,
            "write",
            property(lambda df: captured.append(physical_plan(df)) or get_writer(df)),
        )
        yield captured


@pytest.fixture(scope="module")
def stages(spark, odd_dir, plans, tmp_path_factory):
    """Run the stages in order and return the dtypes, rows and physical plans of each, keyed by stage name."""
    output_dir = tmp_path_factory.mktemp("stages")
    docs = queries.read_corpus_table(spark, odd_dir)
    results = {"documents": (docs.dtypes, docs.collect(), [])}
    for name, stage in corpus_pipeline.STAGES:
        plans.clear()
        stage(spark, docs, odd_dir).write.parquet(str(output_dir / name))
        docs = spark.read.parquet(str(output_dir / name))
        results[name] = docs.dtypes, docs.collect(), list(plans)
    return results


def count_dropped_docs(stages, before: str, after: str) -> Counter:
    assert all(row in stages[before][1] for row in stages[after][1])
    return Counter(row.doc_id for row in stages[before][1]) - Counter(
        row.doc_id for row in stages[after][1]
    )


def test_all_stages_except_the_last_preserve_the_schema(stages):
    assert [
        name for name, result in stages.items() if result[0] != stages["documents"][0]
    ] == ["byte_bpe"]


def test_quality_rules_drop_junk_and_keep_prose(stages):
    dropped = count_dropped_docs(stages, "documents", "quality_rules")
    assert set(dropped) == {*range(40, 48), *range(56, 64), *range(66, 72), None}


def test_deduplication_keeps_one_document_per_duplicate_group(stages):
    assert count_dropped_docs(stages, "quality_rules", "exact_dedup") == {
        48: 1,
        49: 1,
        2: 1,
        5: 2,
        None: 1,
    }
    dropped = count_dropped_docs(stages, "exact_dedup", "simhash_near_dedup")
    assert {52} <= set(dropped) <= {51, 52}
    fingerprints = [
        plain.fingerprint(row.text) for row in stages["simhash_near_dedup"][1]
    ]
    assert len(set(fingerprints)) == len(
        fingerprints
    ) and not plain.near_duplicate_pairs(set(fingerprints), 3)


def test_mix_upsamples_words_by_50_percent_and_feeds_the_tokenizer(stages, tokenizer):
    deduplicated = stages["simhash_near_dedup"][1]
    mixed = stages["mix_sources"][1]
    word_counts = [
        sum(len(plain.words(row.text)) for row in rows)
        for rows in (deduplicated, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], abs=3)
    assert all(row.n_chars == len(row.text) for row in mixed)
    expected = sorted(tokenizer.encode_ordinary(row.text) for row in mixed)
    assert sorted(row.ids for row in stages["byte_bpe"][1]) == expected


def test_plans_are_scalable_and_native_operators_run_in_the_jvm(
    spark, stages, plans, odd_dir
):
    plans.clear()
    notices_plan = physical_plan(queries.license_notices(spark, odd_dir))
    native_plans = [
        notices_plan,
        *plans,
        *stages["exact_dedup"][2],
        *stages["mix_sources"][2],
    ]
    assert not any(map(PYTHON_OPERATOR_PATTERN.search, native_plans))
    assert not any(
        UNSCALABLE_PLAN_PATTERN.search(plan)
        for plan in native_plans + [p for result in stages.values() for p in result[2]]
    )


def test_pipeline_handles_empty_input(spark, no_documents_dir):
    assert (
        corpus_pipeline.run(spark, no_documents_dir).select("doc_id", "ids").collect()
        == []
    )
