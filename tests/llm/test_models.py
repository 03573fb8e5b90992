"""Tests for the class-based language model and the quality classifier."""

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise, product
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from quarterbook.llm import (
    class_model,
    corpus,
    exchange,
    lexicon,
    network,
    packing,
    quality_classifier,
    queries,
)
from tests.llm import brute_force as plain
from tests.llm.made_corpus import documents, junk, prose
from tests.support import (
    assert_same_rows,
    fail_first_attempt,
    settings,
    read_stored_rows,
)

PARTS_OF_SPEECH = (
    "the a one",
    "red big old wet",
    "cat dog fox hen owl",
    "sees eats bites",
)


def make_sentence(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        rng.choice(PARTS_OF_SPEECH[part].split()) for part in (0, 1, 2, 3, 0, 1, 2)
    )


@pytest.fixture(scope="module")
def training_texts():
    return [make_sentence(seed) for seed in range(300)] + ["the rare yak", None]


@pytest.fixture(scope="module")
def model(spark, training_texts):
    return class_model.train(
        documents(spark, training_texts), classes=6, sweeps=4, listed_words=4
    )


def test_find_best_class_matches_brute_force_search():
    rng = np.random.default_rng(1)
    for _ in range(30):
        counts, classes = rng.poisson(rng.gamma(0.5, 6, (9, 9))), np.append(
            rng.integers(3, size=8), 3
        )

        def score_assignment(target_class: int) -> float:
            one_hot = np.eye(4)[[target_class, *classes[1:]]]
            return exchange.Clustering(
                classes, one_hot.T @ counts @ one_hot
            ).log_likelihood()

        others = np.eye(4)[classes[1:]]
        other_counts = others.T @ counts[1:, 1:] @ others
        best = exchange.find_best_class(
            other_counts, counts[0, 1:] @ others, counts[1:, 0] @ others, counts[0, 0]
        )
        assert score_assignment(best) == pytest.approx(
            max(map(score_assignment, range(3)))
        )


def test_cell_counts_do_not_overflow_int32_within_a_task(spark):
    def add_counts(counts: np.ndarray, texts: pa.Array) -> None:
        counts += np.array([1, 10**9, 0, -(10**9)], counts.dtype)

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 1}):
        totals = lexicon.aggregate_cell_counts(
            documents(spark, ["word"] * 7).coalesce(1), 4, add_counts
        ).collect()
    assert_same_rows(totals, [(0, 7), (1, 7 * 10**9), (3, -7 * 10**9)])


def test_no_class_mixes_parts_of_speech(model):
    class_sets = [
        set(model.classes[model.lexicon.units(pa.array(part.split()))])
        for part in PARTS_OF_SPEECH
    ]
    assert sum(map(len, class_sets)) == len(set.union(*class_sets))


def test_scores_are_log_probabilities_of_a_normalized_distribution(
    spark, model, training_texts
):
    counts = Counter(token for text in training_texts for token in plain.tokens(text))

    def get_class(token: str | None) -> int:
        return model.classes[
            -1 if token is None else model.lexicon.units(pa.array([token]))[0]
        ]

    def bigram_prob(prev_token: str | None, token: str | None) -> float:
        emission = (counts[token] + 1) / model.masses[get_class(token)]
        return model.transitions[get_class(prev_token), get_class(token)] * emission

    unseen_prob = (model.transitions[get_class("cat")] / model.masses)[:-1].sum()
    assert unseen_prob + sum(
        bigram_prob("cat", token) for token in counts
    ) == pytest.approx(1)

    texts = [
        make_sentence(1_000),
        " ".join(reversed(make_sentence(1_000).split())),
        "The YAK zzz",
        "",
    ]
    rows = sorted(
        class_model.score(
            documents(spark, texts, score=texts, row=texts), model
        ).collect()
    )
    for row, tokens in zip(rows, map(plain.tokens, texts), strict=True):
        assert row.score == pytest.approx(
            sum(map(math.log10, map(bigram_prob, [None, *tokens], tokens)))
        )
    assert rows[0].score > rows[0].base_score == pytest.approx(rows[1].base_score)
    assert rows[1].perplexity > 5 * rows[0].perplexity


def test_thousands_of_words_with_the_same_suffix_are_clustered_by_context(spark):
    texts = [f"the {i}nouning ends we {i}verbing it" for i in range(2_000)]
    trained = class_model.train(
        documents(spark, texts * class_model.MIN_UNPOOLED_COUNT), classes=12, sweeps=4
    )
    swapped = [f"the {i}verbing ends we {i}nouning it" for i in range(2_000)]
    rows = sorted(
        class_model.score(documents(spark, texts + swapped), trained).collect()
    )
    assert all(
        right.score > wrong.score + 2
        for right, wrong in zip(rows[:2_000], rows[2_000:], strict=True)
    )


def test_joined_words_are_clustered_counted_and_scored_like_broadcast_words(
    spark, training_texts, monkeypatch
):
    monkeypatch.setattr(exchange, "UNITS_PER_SHARD", 20)
    assert (
        exchange.Layout.fitting(2_000, 0).shards
        > exchange.Layout.fitting(1_000, 0).shards
        > 2 * exchange.SHARDS
    )
    trained = class_model.train(
        documents(spark, training_texts),
        classes=6,
        sweeps=4,
        listed_words=4,
        lexicon_words=4,
    )
    classes = {row.word: row.word_class for row in trained.counts.collect()} | {None: 6}
    classes["zzz"] = trained.classes[trained.lexicon.units(pa.array(["zzz"]))[0]]
    class_sets = [{classes[word] for word in part.split()} for part in PARTS_OF_SPEECH]
    assert sum(map(len, class_sets)) == len(set.union(*class_sets))

    counts, bigrams = Counter(), np.zeros((7, 7))
    for tokens in map(plain.tokens, training_texts):
        counts.update(tokens)
        for prev, token in zip([None, *tokens], tokens):
            bigrams[classes[prev], classes[token]] += 1
    smoothed = bigrams + class_model.TRANSITION_PRIOR * (bigrams.sum(axis=0) + 1) / (
        bigrams.sum() + 7
    )
    assert trained.transitions == pytest.approx(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    )

    weights = trained.transitions / trained.masses
    texts = [make_sentence(1_000), "zzz owl The YAK zzz wet hen", ""]
    rows = sorted(class_model.score(documents(spark, texts), trained).collect())
    for row, tokens in zip(rows, map(plain.tokens, texts), strict=True):
        pairs = zip([None, *tokens], tokens)
        probabilities = [
            weights[classes[prev], classes[token]] * (counts[token] + 1)
            for prev, token in pairs
        ]
        assert row.score == pytest.approx(np.log10(probabilities).sum())


def test_network_learns_xor_decision_boundary():
    features = np.random.default_rng(2).normal(size=(1_500, 2))
    labels = (features.prod(axis=1) > 0).astype(float)
    fitted = network.fit_network(features[:1_000], labels[:1_000])
    assert (
        np.mean((fitted.probabilities(features[1_000:]) > 0.5) == labels[1_000:]) > 0.95
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(3)
    log_odds = rng.normal(0, 2, 20_000)
    labels = rng.random(20_000) < 1 / (1 + np.exp(-log_odds))
    assert network.fit_temperature(3 * log_odds, labels) == pytest.approx(3, rel=0.1)


def test_classifier_is_accurate_on_held_out_labels(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_stored_rows(sample_dir, "labels")
    }
    rows = [
        row
        for row in queries.quality_scores(spark, sample_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [row.predicted == label for row in rows if labels[row.doc_id] == label]
            )
            >= 0.9
        )


def test_training_collects_at_most_max_training_rows(spark, monkeypatch):
    row_counts = []
    monkeypatch.setattr(
        quality_classifier,
        "fit_network",
        lambda features, *_: row_counts.append(len(features)),
    )
    docs = documents(spark, [(junk, prose)[seed % 2](seed) for seed in range(60)])
    quality_classifier.train(
        docs, docs.selectExpr("doc_id", "doc_id % 2 AS label"), max_training_rows=25
    )
    assert row_counts == [25]


def test_rare_words_with_the_same_suffix_get_different_scores(spark):
    frequent_words = " ".join(f"word{i}" for i in range(5_000))
    texts = [(junk, prose)[seed % 2](seed) for seed in range(40)]
    docs = documents(
        spark,
        [
            *texts,
            frequent_words,
            frequent_words,
            "we were walking home",
            "buy blinking pills",
        ],
    )
    classifier = quality_classifier.train(
        docs, docs.filter("doc_id < 40").selectExpr("doc_id", "doc_id % 2 AS label")
    )
    stub = SimpleNamespace(
        probabilities=lambda features: features[:, :-4]
        @ np.arange(features.shape[1] - 4)
    )
    scored_df = quality_classifier.score(
        documents(spark, ["walking", "blinking"]), classifier._replace(network=stub)
    )
    assert len({row.score for row in scored_df.collect()}) == 2


def test_joined_and_broadcast_vectors_match_brute_force_context_sums(spark):
    texts = [make_sentence(seed) for seed in range(20)] + [
        "to and fro " * 40_000,
        "up down " * 200,
        f"a {'x' * 60} é",
    ]
    sums = defaultdict(lambda: np.zeros(48))
    for (left, right), count in Counter(
        pair for text in texts for pair in pairwise(text.split())
    ).items():
        for (target, context), i in product([(left, right), (right, left)], range(4)):
            sums[target][xxhash.xxh64_intdigest(context.encode()) // 48**i % 48] += (
                count * (-1) ** i
            )

    def normalize(vector: np.ndarray) -> np.ndarray:
        return vector / np.linalg.norm(vector)

    vectors = {
        word: normalize(normalize(vec) - normalize(sum(sums.values())))
        for word, vec in sums.items()
    } | {"zzz": np.zeros(48)}
    test_texts = [*vectors, "owl to zzz up é and owl the"]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        embeddings = quality_classifier.learn_word_vectors(
            documents(spark, texts), listed_words=3
        )
        pooled_df = embeddings.pool(
            documents(spark, test_texts),
            lambda features: pa.array(list(features)),
            "array<double>",
        )
        rows = sorted(pooled_df.collect())
    for row, test_text in zip(rows, test_texts, strict=True):
        doc_vectors = np.array([vectors[word] for word in test_text.split()])
        assert row.pooled[:48] == pytest.approx(doc_vectors.mean(axis=0), abs=1e-5)
        assert row.pooled[-1] == pytest.approx(
            (np.diff(doc_vectors, axis=0) ** 2).sum() / len(doc_vectors), abs=1e-5
        )


def test_shuffle_bytes_per_rare_word_are_bounded(spark, monkeypatch):
    block_manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager()
    materialize = corpus.materialize
    shuffle_bytes = []
    local_dirs = [Path(local_dir) for local_dir in block_manager.getLocalDiskDirs()]

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    def measure_and_materialize(df, **options):
        existing_files = list_shuffle_files()
        with settings(
            spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "false"}
        ):
            # A DataFrame captures this setting at creation, so derive a new one.
            df.select("*").collect()
        shuffle_bytes.append(
            sum(path.stat().st_size for path in list_shuffle_files() - existing_files)
        )
        return materialize(df, **options)

    monkeypatch.setattr(corpus, "materialize", measure_and_materialize)
    rng = random.Random(5)
    docs = documents(
        spark,
        [" ".join(rng.randbytes(4).hex() for _ in range(500)) for _ in range(100)],
    ).coalesce(2)
    embeddings = quality_classifier.learn_word_vectors(docs, listed_words=10)
    pooled_df = corpus.store(
        embeddings.pool(docs, lambda features: pa.array(features[:, -1]), "double")
    )
    assert pooled_df.filter("pooled > 0").count() == 100
    training_bytes_per_word, *pooling_bytes_per_word = (
        size / 50_000 for size in shuffle_bytes
    )
    assert 0 < training_bytes_per_word < 15
    assert 0 < max(pooling_bytes_per_word) < 25


def test_features_do_not_depend_on_blocks_shards_and_passes(spark, monkeypatch):
    texts = [(junk, prose)[seed % 2](seed) for seed in range(30)] + [None, "", " \n"]
    docs = documents(spark, texts)
    test_docs = documents(spark, [*texts, *texts, *texts, "zzz", "the zzz of"])

    def compute_features(max_broadcast_words: int) -> list:
        embeddings = quality_classifier.learn_word_vectors(
            fail_first_attempt(docs), listed_words=max_broadcast_words
        )
        return sorted(
            embeddings.pool(
                test_docs, lambda features: pa.array(list(features)), "array<double>"
            ).collect()
        )

    baseline = compute_features(quality_classifier.LISTED_WORDS)
    monkeypatch.setattr(quality_classifier, "BLOCK_BYTES", 2_000)
    monkeypatch.setattr(quality_classifier, "SHARD_BYTES", 2_000)
    assert len(baseline) == test_docs.count()
    assert compute_features(3) == baseline


@pytest.mark.parametrize(
    "numbers",
    [[], [0] * 9, [-128, 0, 127], [128, -129], [2**31, 0, -(2**63), 2**63 - 1]],
)
def test_integer_packing_round_trips(numbers):
    assert (
        packing.unpack_integers(
            packing.pack_integers(np.array(numbers, np.int64))
        ).tolist()
        == numbers
    )
