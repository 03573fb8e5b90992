"""Tests for the label model and the quality rules and PII detector built on it. All names and numbers are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from quarterbook.llm import personal_data, quality_rules
from quarterbook.llm.label_model import fit_label_model
from quarterbook.llm.span_kinds import HIGH_CONFIDENCE_MATCHERS, HEURISTIC_PRIOR
from tests.llm import brute_force as plain
from tests.llm.made_corpus import documents, junk, prose
from tests.support import physical_plan

FRAGMENTS = [
    *"a@.+-_ (1",
    "25",
    "256",
    "0000",
    "4111111111111111",
    "a@a.a",
    "1.1.",
    "é",
]


def test_label_model_recovers_accuracies_without_labels_and_beats_majority_vote():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.6, 0.55, 0.55])
    y_true = np.where(rng.random(20_000) < 0.7, 1, -1)
    is_correct = rng.random((20_000, 5)) < accuracies
    has_voted = rng.random((20_000, 5)) < 0.8
    votes = y_true[:, None] * np.where(is_correct, 1, -1) * has_voted
    model = fit_label_model(
        list(Counter(map(tuple, votes.tolist())).items()), [HEURISTIC_PRIOR] * 5
    )
    assert model.accuracies() == pytest.approx(accuracies, abs=0.03)
    model_preds = model.posterior(votes) > 0.5
    majority_preds = votes.sum(axis=1) >= 0
    assert (
        np.mean(model_preds == (y_true > 0))
        > np.mean(majority_preds == (y_true > 0)) + 0.03
    )


def test_rule_that_rejects_every_document_is_outvoted(spark):
    rules = (
        *quality_rules.RULES,
        quality_rules.Rule("too strict", "n_words", good=(500, 600), fair=(400, 700)),
    )
    docs = documents(
        spark, [prose(seed) for seed in range(60)] + [junk(seed) for seed in range(20)]
    )
    filtered_df = quality_rules.filter_documents(docs, rules)
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(60))
    assert "Exchange" not in physical_plan(filtered_df)


@pytest.mark.parametrize(("make", "expected"), [(prose, 200), (junk, 0)])
def test_single_class_corpus_is_kept_or_dropped_entirely(spark, make, expected):
    assert (
        quality_rules.filter_documents(
            documents(spark, [make(seed) for seed in range(200)])
        ).count()
        == expected
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_linear_time_matchers_agree_with_reference_patterns(text):
    spans = [
        (kind, *span)
        for kind, matcher in HIGH_CONFIDENCE_MATCHERS.items()
        for span in matcher.spans(text)
    ]
    assert sorted(spans) == sorted(plain.find_high_confidence_spans(text))


def test_classifier_finds_pii_missed_by_high_confidence_patterns_and_ignores_hard_negatives(
    spark,
):
    redactions = {
        "please contact jane (at) example (dot) org soon": "please contact [email] soon",
        "you can call (555) 010-0142 today": "you can call [phone] today",
        "my card 4111.1111.1111.1111 expired": "my card [card] expired",
        "a letter to Mrs. Sarah Miller arrived": "a letter to Mrs. [person] arrived",
        "she lives at 12 Maple Street now": "she lives at [address] now",
        "his ssn is 123-45-6789 alas": "his ssn is [national_id] alas",
        "use iban DE89 3704 0044 0532 0130 00 only": "use iban [iban] only",
        "he was born on 1984-03-07 there": "he was born on [birth_date] there",
        'set token = "9f8a7c6d5e4f3a2b" first': 'set token = "[secret]" first',
        "the host 2001:db8::8a2e:370 answered": "the host [ip] answered",
        "🙂 a@b.example +30569309025904": "🙂 [email] [phone]",
    }
    hard_negatives = [
        "order 9807915762804490 was sent, and 4807915762804491 too",
        "it was updated 2021-05-06 at 12:30:45 in the Apache License",
        "the password: required field, the primary key = customer_id",
    ]
    expected = redactions | dict(zip(hard_negatives, hard_negatives))
    rng = random.Random(3)
    texts = [f"{prose(seed, 20)} {rng.choice(list(expected))}" for seed in range(300)]
    model = personal_data.train(documents(spark, texts), max_training_rows=100)
    spans_df = personal_data.find_spans(documents(spark, list(expected)), model)
    assert (
        dict(
            spans_df.select(
                "text", personal_data.redact_spans(col("text"), col("spans"))
            ).collect()
        )
        == expected
    )
    assert (
        model.accuracies()["card", "checksum"] > model.accuracies()["card", "gazetteer"]
    )


def test_long_secrets_are_fully_redacted(spark):
    # These are fake credentials, used only for this test.
    segment = "9f8A7c6D5e" * 20
    expected = {
        f"set token={segment}.{segment}.{segment}. Then go": "set token=[secret]. Then go",
        f"use ghp_{segment * 3} here": "use [secret] here",
        f'the secret: "{segment * 5_000}==" ends': 'the secret: "[secret]" ends',
        "token=" + "." * 200_000: "token=" + "." * 200_000,
    }
    docs = documents(spark, list(expected))
    spans_df = personal_data.find_spans(docs, personal_data.train(docs))
    assert (
        dict(
            spans_df.select(
                "text", personal_data.redact_spans(col("text"), col("spans"))
            ).collect()
        )
        == expected
    )
