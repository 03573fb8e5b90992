"""Rule-based quality filtering with weak supervision.

Each rule votes for a document, votes against it, or abstains. ``label_model`` estimates rule accuracies from their
agreement across the corpus, and documents are filtered on their posterior probability of being good. Unlike requiring
every rule to pass, this prevents a single unreliable rule from rejecting a document. No text is shuffled.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, struct, when

from quarterbook.llm.batches import (
    to_numpy_mask,
    map_texts,
    get_byte_buffers,
    split_words,
)
from quarterbook.llm.corpus import WHITE_SPACE
from quarterbook.llm.label_model import ABSTAIN, NO, YES, LabelModel, fit_label_model

# Base checks: documents with too few words or mostly repeated words are rejected regardless of the rule votes.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

MIN_PROBABILITY = 0.5

# Label model prior: bad documents fail only some rules, and good documents rarely get a negative vote.
RULE_PRIOR = ((0.3, 0.2, 0.5), (0.01, 0.14, 0.85))

# Characters typical of markup, menus and spam.
SYMBOLS = b"#*$%&|<>"

# The most common function words in English, German, French, Spanish, Portuguese and Italian.
STOP_WORDS = """
    the of and to in a is that it for on was be with as this by at are from
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les en un du une que est pour qui dans par pas sur avec
    el y los se del las por con no una su para es al
    o e do da em um os não uma com
    il di che per non della
""".split()

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_plain_words",
    "n_upper_words",
    "n_stop_words",
    "n_sentences",
    "n_top_word",
)


class Rule(NamedTuple):
    """A labelling function based on ``measure``, a SQL expression over the signal columns.

    Votes ``YES`` inside the ``good`` range and ``NO`` outside the ``fair`` range. Abstains in between or on null.
    """

    name: str
    measure: str
    good: tuple[float, float]
    fair: tuple[float, float]

    def vote(self) -> Column:
        """Return a column with this rule's vote for each document."""
        metric = expr(self.measure)
        return (
            when(metric.between(*self.good), YES)
            .when(~metric.between(*self.fair), NO)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("word_length", "try_divide(word_chars, n_words)", good=(3.5, 8), fair=(3, 10)),
    Rule("symbols", "try_divide(n_symbols, n_words)", good=(0, 0.02), fair=(0, 0.1)),
    Rule(
        "plain_words",
        "try_divide(n_plain_words, n_words)",
        good=(0.9, 1),
        fair=(0.75, 1),
    ),
    Rule(
        "upper_case", "try_divide(n_upper_words, n_words)", good=(0, 0.1), fair=(0, 0.3)
    ),
    Rule(
        "stop_words",
        "try_divide(n_stop_words, n_words)",
        good=(0.15, 0.65),
        fair=(0.08, 0.8),
    ),
    Rule(
        "sentences",
        "try_divide(n_sentences, n_words)",
        good=(0.025, 0.25),
        fair=(0.01, 0.4),
    ),
    Rule(
        "repeated_lines",
        "try_divide(n_dup_lines, n_lines)",
        good=(0, 0.1),
        fair=(0, 0.3),
    ),
    Rule(
        "repeated_phrases",
        "try_divide(n_repeat_words, n_words)",
        good=(0, 0.15),
        fair=(0, 0.4),
    ),
    Rule(
        "commonest_word",
        "try_divide(n_top_word, n_words)",
        good=(0, 0.12),
        fair=(0, 0.2),
    ),
)


def with_signals(docs: DataFrame) -> DataFrame:
    """Add the ``SIGNALS`` count columns, computed over the full text. All are zero for a text without words.

    Words are split on ASCII whitespace and lines on line feeds. ``n_dup_lines`` counts non-blank lines that duplicate
    an earlier line, and ``n_repeat_words`` counts words covered by a trigram that occurs more than once in the text.
    """
    signals_struct = map_texts(
        _compute_signals, f"struct<{', '.join(f'{name}: long' for name in SIGNALS)}>"
    )
    temp_col = SIGNALS[0]
    return docs.withColumn(temp_col, signals_struct).withColumns(
        {name: col(temp_col)[name] for name in SIGNALS}
    )


def fit_rules(signals: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate rule accuracies from the ``with_signals`` rows that pass the base checks.

    Duplicate rows are all counted.
    """
    pattern_counts = (
        signals.filter(~_fails_base_checks())
        .groupBy(_collect_rule_votes(rules))
        .count()
        .collect()
    )
    return fit_label_model(
        [tuple(row) for row in pattern_counts], [RULE_PRIOR] * len(rules)
    )


def with_quality_predictions(
    signals: DataFrame,
    model: LabelModel,
    rules: Sequence[Rule] = RULES,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Add the rules' ``votes``, the posterior ``probability`` of good quality, ``base_failed`` and ``kept``.

    A document is kept if it passes the base checks and its probability is at least ``min_probability``. A text
    without words fails the base checks, and all rules abstain on it. Identical texts get identical predictions.
    """
    votes_df = signals.withColumns(
        {"votes": _collect_rule_votes(rules), "base_failed": _fails_base_checks()}
    )
    scored_df = votes_df.withColumn("probability", model.posterior_column(col("votes")))
    return scored_df.withColumn(
        "kept", ~col("base_failed") & (col("probability") >= min_probability)
    )


def filter_documents(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return the rows that pass the quality filter, unchanged. Scans the texts twice: once to fit, once to filter."""
    signals = with_signals(docs.select("text", struct("*").alias("row")))
    return (
        with_quality_predictions(
            signals, fit_rules(signals, rules), rules, min_probability
        )
        .filter("kept")
        .select("row.*")
    )


def _fails_base_checks() -> Column:
    return expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )


def _collect_rule_votes(rules: Sequence[Rule]) -> Column:
    return array(*(rule.vote() for rule in rules))


def _compute_signals(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    encoded = words.flat.dictionary_encode()
    vocab = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    text_indices = words.owners()

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return words.sums(to_numpy_mask(vocab_values)[word_ids])

    text_word_ids = _dense_pair_ids(text_indices, word_ids)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(
        top_word_counts, text_indices, np.bincount(text_word_ids)[text_word_ids]
    )
    line_counts, duplicate_line_counts = _count_lines(texts)
    counts = {
        "n_words": words.sizes(),
        "word_chars": sum_per_text(pc.utf8_length(vocab)),
        "n_symbols": _count_symbols(texts),
        "n_dup_lines": duplicate_line_counts,
        "n_repeat_words": words.sums(
            _repeated_trigram_mask(text_word_ids, text_indices)
        ),
        "n_lines": line_counts,
        "n_plain_words": sum_per_text(
            pc.match_substring_regex(vocab, r"^\pP?[\pL\pM][\pL\pM'’-]*\pP?$")
        ),
        "n_upper_words": sum_per_text(
            pc.and_(pc.utf8_is_upper(vocab), pc.greater(pc.utf8_length(vocab), 1))
        ),
        "n_stop_words": sum_per_text(
            pc.is_in(pc.utf8_lower(vocab), pa.array(STOP_WORDS, vocab.type))
        ),
        "n_sentences": sum_per_text(pc.match_substring_regex(vocab, r"[.!?。]$")),
        "n_top_word": top_word_counts,
    }
    return pa.StructArray.from_arrays([counts[name] for name in SIGNALS], SIGNALS)


def _dense_pair_ids(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign a dense ID to each distinct ``(left, right)`` pair of 32-bit integers."""
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _repeated_trigram_mask(
    text_word_ids: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return a mask of words covered by a repeated trigram. ``text_word_ids`` has one ID per (text, word) pair."""
    trigram_ids = _dense_pair_ids(
        _dense_pair_ids(text_word_ids[:-2], text_word_ids[1:-1]), text_word_ids[2:]
    )
    is_repeated = (np.bincount(trigram_ids)[trigram_ids] > 1) & (
        text_indices[:-2] == text_indices[2:]
    )
    mask = np.zeros(len(text_word_ids), bool)
    for offset in range(3):
        mask[offset : offset + len(is_repeated)] |= is_repeated
    return mask


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of non-blank lines per text, and how many of them duplicate an earlier line."""
    lines = pc.split_pattern(texts, "\n")
    non_blank = pc.not_equal(pc.ascii_ltrim(lines.flatten(), WHITE_SPACE), "")
    text_indices = pc.list_parent_indices(lines).filter(non_blank).to_numpy()
    line_ids = lines.flatten().filter(non_blank).dictionary_encode().indices.to_numpy()
    counts = np.bincount(text_indices, minlength=len(texts))
    return counts, counts - np.bincount(
        np.unique(text_indices << 32 | line_ids) >> 32, minlength=len(texts)
    )


def _count_symbols(texts: pa.Array) -> np.ndarray:
    data, offsets = get_byte_buffers(texts)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    return np.diff(np.searchsorted(np.flatnonzero(is_symbol[data]), offsets))
