"""A class-based bigram language model (Brown et al., 1992), for scoring documents by perplexity.

    P(word | previous word) = P(class | previous class) * P(word | class)

Classes are learned by ``exchange``. Every word seen at least ``MIN_UNPOOLED_COUNT`` times is clustered individually,
with no cap on the number of such words; rarer and unseen words are pooled by suffix. Per-word counts and classes are
stored in a distributed table. Emissions use add-one smoothing, with one extra word per class representing all unseen
words, and transitions are smoothed towards the class frequencies. Texts are ASCII-lowercased, split on ASCII
whitespace and terminated with an end token.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from quarterbook.llm.batches import (
    SLICE_BYTES,
    TokenizedTexts,
    slice_by_bytes,
    map_texts,
    release_memory,
    split_words,
)
from quarterbook.llm.corpus import scratch, store, unpack_rows
from quarterbook.llm.exchange import (
    PIECES,
    SWEEPS,
    Layout,
    cluster_units,
    merge_partial_counts,
)
from quarterbook.llm.lexicon import (
    Codes,
    Lexicon,
    count_words,
    get_frequent_words,
    lookup_oov_words,
)

NUM_CLASSES = 48

# Words with at least this count are clustered individually; rarer words are clustered in pools.
MIN_UNPOOLED_COUNT = 5
NUM_POOLS = 1024

# Maximum number of frequent words whose counts and unit IDs are broadcast to tasks. The rest are looked up with a
# join, so no known word can become a hot join key.
MAX_BROADCAST_WORDS = 200_000

# Smoothing pseudocount per source class, distributed according to the overall class frequencies.
TRANSITION_PRIOR = 50.0

_WORDS_PER_BUCKET = 1024
_PARTIAL_SCORE_SCHEMA = "struct<n_tokens: long, n_known: long, log_counts: double, codes: binary, unlisted: array<string>>"


class ClassModel(NamedTuple):
    """A trained class-based bigram model.

    ``counts`` is a materialized table of every ``word`` with its ``count`` and ``word_class``, and ``listed`` holds
    the counts of the broadcast words. ``classes`` holds the class of each ``lexicon`` unit, then that of the end token.
    ``transitions[previous, next]`` is the class transition probability. A word in class ``c`` has emission probability
    ``(count + 1) / masses[c]``. ``n_tokens`` and ``n_types`` count training tokens and types, including the end token.
    """

    counts: DataFrame
    listed: pa.Table
    lexicon: Lexicon
    classes: np.ndarray
    transitions: np.ndarray
    masses: np.ndarray
    n_texts: int
    n_tokens: int
    n_types: int


def train(
    docs: DataFrame,
    classes: int = NUM_CLASSES,
    sweeps: int = SWEEPS,
    listed_words: int = MAX_BROADCAST_WORDS,
    lexicon_words: int = MAX_BROADCAST_WORDS,
) -> ClassModel:
    """Train on every word of every row, including duplicate rows. Empty input gives uniform class probabilities.

    ``listed_words`` and ``lexicon_words`` only control how many counts and unit IDs are broadcast instead of joined.
    """
    with scratch(docs.sparkSession) as store_output:
        word_counts = store(count_words(docs, _tokenize))
        frequent_words = get_frequent_words(
            word_counts, max(listed_words, lexicon_words)
        )
        lexicon = Lexicon(
            frequent_words.filter(pc.field("count") >= MIN_UNPOOLED_COUNT)[
                "word"
            ].combine_chunks(),
            NUM_POOLS,
        )
        vocabulary = store(_assign_units(word_counts, lexicon))
        max_unit, n_words = vocabulary.agg(F.max("unit"), F.sum("count")).first()
        layout = Layout.fitting(
            max(lexicon.size(), (max_unit or 0) + 1) + 1, n_words or 0
        )
        overflow_units = vocabulary.filter(col("unit") >= lexicon.size()).select(
            "word", "unit"
        )
        clustering = cluster_units(
            _count_bigrams(docs, lexicon, overflow_units, layout),
            layout,
            classes,
            sweeps,
        )
        counts = store_output(_assign_classes(vocabulary, clustering.classes))

    token_counts = clustering.bigrams.sum(axis=0)
    frequencies = (token_counts + 1) / (token_counts + 1).sum()
    transitions = (clustering.bigrams + TRANSITION_PRIOR * frequencies) / (
        token_counts[:, None] + TRANSITION_PRIOR
    )
    type_counts = _count_words_per_class(counts, classes)
    n_texts = int(token_counts[-1])
    return ClassModel(
        counts=counts,
        listed=frequent_words[:listed_words],
        lexicon=lexicon,
        classes=np.append(
            clustering.classes[: lexicon.size()].astype(np.int64), classes
        ),
        transitions=transitions,
        masses=token_counts + type_counts + 1,
        n_texts=n_texts,
        n_tokens=int(token_counts.sum()),
        n_types=int(type_counts.sum()) + (n_texts > 0),
    )


def score(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Replace each row's ``text`` with ``n_tokens``, ``n_known``, ``score``, ``perplexity`` and ``base_score``.

    ``score`` is the log10 probability of the text, and ``base_score`` is the same under an add-one unigram baseline.
    A text with no words is scored as just the end token. Duplicate rows are preserved.
    """
    lexicon = model.lexicon
    classes = model.classes
    n_texts = model.n_texts
    broadcast_words = model.listed["word"].combine_chunks()
    broadcast_log_counts = np.log10(np.append(model.listed["count"].to_numpy(), 0) + 1)
    log_transition_weights = np.log10(model.transitions / model.masses)
    code_dtype = np.min_scalar_type(~classes[-1])

    def compute_partial_scores(texts: pa.Array) -> pa.Array:
        """Compute partial scores from the broadcast words. Other words get a fallback class, used if they are unseen."""
        words = _tokenize(texts)
        word_indices = (
            pc.index_in(words.flat, broadcast_words.cast(texts.type))
            .fill_null(-1)
            .to_numpy()
        )
        word_classes = classes[lexicon.units(words.flat)]
        codes = Codes(
            np.where(word_indices < 0, ~word_classes, word_classes).astype(code_dtype),
            words.bounds,
        )
        fields = {
            "n_tokens": words.sizes() + 1,
            "n_known": words.sums(word_indices >= 0) + (n_texts > 0),
            "log_counts": words.sums(broadcast_log_counts[word_indices])
            + np.log10(n_texts + 1),
            "codes": codes.pack(),
            "unlisted": codes.unlisted(words),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def score_transitions(packed_codes: pa.Array, matches: pa.Array) -> pa.Array:
        text_scores = []
        for word_classes, offsets in _resolve_codes(
            packed_codes, code_dtype, matches, "word_class"
        ):
            bigram_scores = log_transition_weights[
                _extract_bigrams(word_classes, offsets, len(log_transition_weights) - 1)
            ]
            text_scores.append(
                np.add.reduceat(
                    bigram_scores, offsets[:-1] + np.arange(len(offsets) - 1)
                )
            )
        return pa.array(np.concatenate(text_scores))

    row = struct("*").dropFields("text").alias("row")
    partial_scores = docs.select(
        row, map_texts(compute_partial_scores, _PARTIAL_SCORE_SCHEMA).alias("local")
    ).select("row", "local.*")
    lookup_columns = {
        "more_known": array_size("found"),
        "more_counts": expr(
            "aggregate(found.count, 0D, (total, count) -> total + log10(count + 1))"
        ),
        "log_classes": arrow_udf(score_transitions, "double").asNondeterministic()(
            "codes", "found"
        ),
    }
    scored = lookup_oov_words(partial_scores, model.counts).withColumns(lookup_columns)

    log_counts = col("log_counts") + coalesce("more_counts", lit(0.0))
    log_prob = log_counts + col("log_classes")
    result_columns = {
        "n_tokens": col("n_tokens"),
        "n_known": col("n_known") + coalesce("more_known", lit(0)),
        "score": log_prob,
        "perplexity": F.pow(10.0, -log_prob / col("n_tokens")),
        "base_score": log_counts
        - col("n_tokens") * float(np.log10(model.n_tokens + model.n_types + 1)),
    }
    return unpack_rows(scored, result_columns)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.ascii_lower(texts))


def _extract_bigrams(
    token_ids: np.ndarray, offsets: np.ndarray, boundary_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right IDs of every bigram, padding both ends of each text with ``boundary_id``."""
    return np.insert(token_ids, offsets[:-1], boundary_id), np.insert(
        token_ids, offsets[1:], boundary_id
    )


def _assign_units(word_counts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add each word's ``unit`` ID. Unpooled words missing from the lexicon get overflow IDs above its range.

    Overflow IDs are assigned within hash buckets, so they are deterministic but may have a few gaps.
    """

    def lookup_units(words: pa.Array) -> pa.Array:
        return pa.array(lexicon.units(words))

    vocabulary = store(
        word_counts.withColumn("unit", arrow_udf(lookup_units, "long")("word"))
    )
    is_overflow = (col("count") >= MIN_UNPOOLED_COUNT) & (
        col("unit") >= len(lexicon.words)
    )
    n_buckets = vocabulary.filter(is_overflow).count() // _WORDS_PER_BUCKET + 1
    bucket = pmod(xxhash64("word"), lit(n_buckets))
    rank = (
        row_number()
        .over(Window.partitionBy(bucket).orderBy(desc("count"), "word"))
        .cast("long")
        - 1
    )
    overflow_words = vocabulary.filter(is_overflow).withColumn(
        "unit", lexicon.size() + rank * n_buckets + bucket
    )
    return vocabulary.filter(~is_overflow).unionByName(overflow_words)


def _assign_classes(vocabulary: DataFrame, classes: np.ndarray) -> DataFrame:
    def lookup_classes(units: pa.Array) -> pa.Array:
        return pa.array(classes[units.to_numpy()].astype(np.int32))

    return vocabulary.select(
        "word", "count", arrow_udf(lookup_classes, "int")("unit").alias("word_class")
    )


def _resolve_codes(
    packed_codes: pa.Array, dtype: np.dtype, matches: pa.Array, column: str
) -> Iterator[Codes]:
    """Yield codes per slice, replacing each negative code with its match's ``column``, or else its bitwise complement."""
    for row_slice in slice_by_bytes(packed_codes, SLICE_BYTES * dtype.itemsize // 8):
        codes = Codes.unpack(packed_codes[row_slice], dtype)
        positions, entries = codes.locate(matches[row_slice])
        resolved = np.maximum(codes.flat, ~codes.flat).astype(np.int64)
        resolved[positions] = entries.field(column).to_numpy()
        yield Codes(resolved, codes.bounds)
    release_memory()


def _count_bigrams(
    docs: DataFrame, lexicon: Lexicon, overflow_units: DataFrame, layout: Layout
) -> DataFrame:
    """Count unit bigrams into materialized shards. ``overflow_units`` holds the unit IDs above the lexicon's range."""

    def encode(texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        units = lexicon.units(words.flat)
        codes = Codes(
            np.where(units < len(lexicon.words), units, ~units).astype(np.int32),
            words.bounds,
        )
        return pa.StructArray.from_arrays(
            [codes.pack(), codes.unlisted(words)], ["codes", "unlisted"]
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for units, offsets in _resolve_codes(
                batch["codes"], np.dtype(np.int32), batch["found"], "unit"
            ):
                yield layout.pieces(*_extract_bigrams(units, offsets, layout.units - 1))

    encoded = docs.select(
        map_texts(encode, "struct<codes: binary, unlisted: array<string>>").alias(
            "local"
        )
    )
    with scratch(docs.sparkSession) as store_output:
        return store_output(
            merge_partial_counts(
                store(
                    lookup_oov_words(
                        encoded.select("local.*"), overflow_units
                    ).mapInArrow(count_partition, PIECES)
                )
            )
        )


def _count_words_per_class(word_counts: DataFrame, classes: int) -> np.ndarray:
    """Return the number of distinct words in each class."""
    type_counts = np.zeros(classes + 1)
    for class_id, count in word_counts.groupBy("word_class").count().collect():
        type_counts[class_id] = count
    return type_counts
