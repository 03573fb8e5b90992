"""Detect personal data (PII) in text using weak supervision (Ratner et al., 2016).

1. ``span_kinds`` generates candidate spans, and its pattern, gazetteer and context labelers vote on each.
2. Spark aggregates the votes over the whole corpus, and ``label_model`` estimates each labeler's accuracy from them.
3. The posteriors are used as soft labels for a logistic span classifier. Its features also include the span's shape
   and context words, so it can learn signals that no labeler covers.
4. The classifier scores every candidate. Accepted spans are combined with those from a few high-confidence patterns.

The texts are scanned twice and never shuffled.
"""

import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    concat,
    concat_ws,
    count,
    greatest,
    lit,
    pmod,
    struct,
    substr,
    substring,
    when,
    xxhash64,
)

from quarterbook.llm.batches import to_numpy_mask, map_texts, iter_text_slices
from quarterbook.llm.corpus import scratch, store, text_or_empty
from quarterbook.llm.label_model import LabelModel, fit_label_model, sigmoid
from quarterbook.llm.span_kinds import (
    HIGH_CONFIDENCE_MATCHERS,
    CONTEXT_CHARS,
    SPAN_KINDS,
    Candidate,
    PatternMatcher,
)

MIN_PROBABILITY = 0.5

# The classifier is trained on the driver on at most this many candidates, split evenly across vote patterns.
MAX_TRAINING_ROWS = 50_000

FEATURE_BUCKETS = 1 << 16

_TRAINING_STEPS = 200
_L2_PENALTY = 1.0
_KIND_ORDER = {kind: index for index, kind in enumerate(SPAN_KINDS)}
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, certain: boolean, probability: double>>"
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "certain": pa.bool_(),
        "probability": pa.float64(),
    }
)
_CANDIDATE_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "votes": pa.list_(pa.int32()),
        "features": pa.list_(pa.int32()),
    }
)


class Span(NamedTuple):
    """A span of personal data from ``start`` (inclusive) to ``end`` (exclusive), in code points."""

    kind: str
    start: int
    end: int
    certain: bool
    probability: float


class SpanModel(NamedTuple):
    """The label model for each span kind, and the classifier's weight for each hashed feature."""

    labelers: dict[str, LabelModel]
    weights: np.ndarray

    def accuracies(self) -> dict[tuple[str, str], float]:
        """Return each labeler's estimated accuracy, keyed by kind and labeler name."""
        return {
            (kind, name): float(accuracy)
            for kind, model in self.labelers.items()
            for name, accuracy in zip(SPAN_KINDS[kind].labelers, model.accuracies())
        }


def train(docs: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS) -> SpanModel:
    """Fit the label models on all candidates in ``docs``, then train the classifier on their posteriors.

    Duplicate rows all count towards the label models. A kind with no candidates falls back to its labelers' prior.
    """
    with scratch(docs.sparkSession):
        schema = "kind string, votes array<int>, features array<int>"
        candidates = docs.select(text_or_empty()).mapInArrow(
            _featurize_candidates, schema
        )
        distinct_candidates = store(
            candidates.groupBy("kind", "votes", "features").count()
        )
        # Safe to collect and broadcast: a kind with n labelers has at most 3^n vote patterns.
        aggregations = F.sum("count").alias("spans"), count("*").alias("forms")
        vote_patterns = store(
            distinct_candidates.groupBy("kind", "votes").agg(*aggregations)
        )
        pattern_rows = vote_patterns.collect()
        label_models = {
            name: fit_label_model(
                [(row.votes, row.spans) for row in pattern_rows if row.kind == name],
                kind.beliefs(),
            )
            for name, kind in SPAN_KINDS.items()
        }
        bucketed = distinct_candidates.join(
            broadcast(vote_patterns), ["kind", "votes"]
        ).withColumn("draw", pmod(xxhash64("features"), "forms"))
        rows_per_pattern = max(1, max_training_rows // max(1, len(pattern_rows)))
        sample = (
            bucketed.filter(col("draw") < rows_per_pattern)
            .orderBy("draw", "features")
            .limit(max_training_rows)
            .collect()
        )

    posteriors = {
        (row.kind, *row.votes): label_models[row.kind].posterior(np.array([row.votes]))[
            0
        ]
        for row in pattern_rows
    }
    labels = np.array([posteriors[row.kind, *row.votes] for row in sample])
    return SpanModel(
        label_models,
        _fit_classifier(
            [row.features for row in sample],
            labels,
            _initial_vote_weights(label_models),
        ),
    )


def find_spans(
    docs: DataFrame, model: SpanModel, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Add a ``spans`` column of ``Span`` structs, sorted by start and then by kind in ``SPAN_KINDS`` order.

    High-confidence (``certain``) spans of different kinds may overlap. A candidate is kept if its probability
    exceeds ``min_probability`` and it overlaps no high-confidence or higher-probability span; ties go to the earlier
    span. Null and empty texts have no spans, and identical texts get identical spans.
    """
    weights = model.weights

    def detect_spans(texts: pa.Array) -> pa.Array:
        spans_by_row = defaultdict(list)
        for row, _, kind, start, end in _find_matches(
            texts, HIGH_CONFIDENCE_MATCHERS.items()
        ):
            spans_by_row[row].append(Span(kind, start, end, True, 1.0))
        for row, kind, start, end, _, features in _extract_candidates(texts):
            if (
                probability := float(sigmoid(weights[features].sum()))
            ) > min_probability:
                spans_by_row[row].append(Span(kind, start, end, False, probability))
        return pa.array(
            [_resolve_overlaps(spans_by_row.get(row, [])) for row in range(len(texts))],
            pa.list_(_SPAN_ARROW_TYPE),
        )

    return docs.withColumn("spans", map_texts(detect_spans, _SPANS_SCHEMA))


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with its kind in brackets, e.g. ``[email]``. Overlapping spans are merged."""

    def redact_span(acc: Column, span: Column) -> Column:
        gap_text = substring(text, acc["end"] + 1, span["start"] - acc["end"])
        segment = when(
            span["start"] >= acc["end"],
            concat(gap_text, lit("["), span["kind"], lit("]")),
        )
        return build_state(
            concat_ws("", acc["text"], segment), greatest(acc["end"], span["end"])
        )

    def build_state(redacted_text: Column, end: Column) -> Column:
        return struct(redacted_text.alias("text"), end.alias("end"))

    return aggregate(
        spans,
        build_state(lit(""), lit(0)),
        redact_span,
        lambda acc: concat(acc["text"], substr(text, acc["end"] + 1)),
    )


def _find_matches(
    texts: pa.Array, matchers: Iterable[tuple[str, PatternMatcher]]
) -> Iterator[tuple[int, str, str, int, int]]:
    """Yield (row, text, kind, start, end) per match. Texts are prefiltered in Arrow by each matcher's ``hint``."""
    for kind, matcher in matchers:
        for row in np.flatnonzero(
            to_numpy_mask(pc.match_substring_regex(texts, matcher.hint))
        ).tolist():
            text = texts[row].as_py()
            yield from (
                (row, text, kind, start, end) for start, end in matcher.spans(text)
            )


def _extract_candidates(
    texts: pa.Array,
) -> Iterator[tuple[int, str, int, int, list[int], list[int]]]:
    """Yield (row, kind, start, end, votes, hashed features) for each candidate."""
    matchers = (
        (name, matcher) for name, kind in SPAN_KINDS.items() for matcher in kind.finders
    )
    for row, text, kind, start, end in _find_matches(texts, matchers):
        before = text[max(0, start - CONTEXT_CHARS) : start]
        after = text[end : end + CONTEXT_CHARS]
        candidate = Candidate(text[start:end], before.lower(), after.lower())
        votes = [labeler(candidate) for labeler in SPAN_KINDS[kind].labelers.values()]
        yield row, kind, start, end, votes, [
            _hash_feature(kind, name)
            for name in _extract_feature_names(candidate, votes)
        ]


def _featurize_candidates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for texts in iter_text_slices(batches):
        rows = [
            dict(kind=kind, votes=votes, features=features)
            for _, kind, _, _, votes, features in _extract_candidates(texts)
        ]
        yield pa.RecordBatch.from_pylist(rows, _CANDIDATE_SCHEMA)


def _extract_feature_names(candidate: Candidate, votes: list[int]) -> list[str]:
    shape = re.sub(
        r"[^\W\d]+", "a", re.sub(r"\d+", "9", candidate.value[:CONTEXT_CHARS])
    )
    return [
        "bias",
        *(f"vote {labeler_index} {vote}" for labeler_index, vote in enumerate(votes)),
        f"shape {shape}",
        f"length {len(candidate.value).bit_length()}",
        *(f"before {word}" for word in re.findall(r"\w+", candidate.before)[-2:]),
        *(f"after {word}" for word in re.findall(r"\w+", candidate.after)[:1]),
    ]


def _hash_feature(kind: str, feature: str) -> int:
    return zlib.crc32(f"{kind} {feature}".encode()) % FEATURE_BUCKETS


def _initial_vote_weights(label_models: dict[str, LabelModel]) -> np.ndarray:
    """Return initial classifier weights that reproduce the label models' predictions."""
    weights = np.zeros(FEATURE_BUCKETS)
    for kind, model in label_models.items():
        weights[_hash_feature(kind, "bias")] = model.prior_log_odds()
        for (labeler_index, vote_index), evidence in np.ndenumerate(model.evidence()):
            weights[_hash_feature(kind, f"vote {labeler_index} {vote_index - 1}")] = (
                evidence
            )
    return weights


def _fit_classifier(
    features: list[list[int]], labels: np.ndarray, initial_weights: np.ndarray
) -> np.ndarray:
    """Fit logistic regression on soft labels with AdaGrad, L2-regularised towards ``initial_weights``."""
    row_indexes = np.repeat(np.arange(len(features)), [len(row) for row in features])
    feature_indexes = np.array([bucket for row in features for bucket in row], np.int64)
    weights = initial_weights.copy()
    sum_squared_gradients = np.ones(FEATURE_BUCKETS)
    for _ in range(_TRAINING_STEPS):
        errors = sigmoid(np.bincount(row_indexes, weights[feature_indexes])) - labels
        gradient = np.bincount(
            feature_indexes, errors[row_indexes], FEATURE_BUCKETS
        ) + _L2_PENALTY * (weights - initial_weights)
        sum_squared_gradients += gradient**2
        weights -= 0.1 * gradient / np.sqrt(sum_squared_gradients)
    return weights


def _resolve_overlaps(spans: list[Span]) -> list[Span]:
    """Keep all high-confidence spans, greedily add non-overlapping ones by probability, and sort by position."""
    covered = bytearray(max((span.end for span in spans), default=0))
    selected = []
    for span in sorted(
        spans, key=lambda span: (not span.certain, -span.probability, span.start)
    ):
        if span.certain or covered.find(1, span.start, span.end) < 0:
            covered[span.start : span.end] = b"\x01" * (span.end - span.start)
            selected.append(span)
    return sorted(selected, key=lambda span: (span.start, _KIND_ORDER[span.kind]))
