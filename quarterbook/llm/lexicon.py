"""Corpus word counts, and a bounded-size mapping from any word to an integer *unit* ID.

The full vocabulary grows with the corpus, so only the frequent words are broadcast to tasks. Each gets its own unit.
Every other word, seen or unseen, is out of vocabulary (OOV) for the lexicon and is hashed by suffix to a shared unit.
Per-word data for OOV words stays in a table, which ``lookup_oov_words`` joins to the texts.
"""

from collections.abc import Callable, Iterator
from itertools import accumulate, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    struct,
)

from quarterbook.llm.batches import (
    TokenizedTexts,
    get_byte_buffers,
    split_words,
    iter_text_slices,
)
from quarterbook.llm.corpus import join_by_size, store, text_or_empty

# Longer words are excluded from the frequent word list, which bounds its size in bytes as well as in words.
MAX_WORD_BYTES = 48
SUFFIX_BYTES = 3

# A task flushes its int32 table once any cell is halfway to overflow. A single slice of texts adds far less than this.
_CELL_FLUSH_THRESHOLD = 1 << 30


class Lexicon(NamedTuple):
    """The frequent ``words``, which take the first unit IDs, and the number of hash buckets (``pools``) for the rest."""

    words: pa.Array
    pools: int

    def size(self) -> int:
        """Return the number of units."""
        return len(self.words) + self.pools

    def units(self, words: pa.Array) -> np.ndarray:
        """Return the unit ID of each word."""
        unit_ids = (
            pc.index_in(words, self.words.cast(words.type))
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        oov_indices = np.flatnonzero(unit_ids < 0)
        data, offsets = get_byte_buffers(words)
        starts = offsets[oov_indices]
        ends = offsets[oov_indices + 1]
        suffixes = sum(
            data[np.maximum(ends - 1 - i, starts)].astype(np.int64) << 8 * i
            for i in range(SUFFIX_BYTES)
        )
        unit_ids[oov_indices] = (
            len(self.words) + (suffixes * 0x9E3779B1 >> 20) % self.pools
        )
        return unit_ids


class Codes(NamedTuple):
    """One integer code per word in a batch of texts, laid out as in ``TokenizedTexts``. OOV codes are negative."""

    flat: np.ndarray
    bounds: np.ndarray

    @classmethod
    def unpack(cls, packed: pa.Array, dtype: type | np.dtype) -> "Codes":
        """Deserialize the output of ``pack``."""
        data, offsets = get_byte_buffers(packed)
        return cls(data.copy().view(dtype), offsets // np.dtype(dtype).itemsize)

    def pack(self) -> pa.Array:
        """Serialize to one binary value per text, which Spark transfers much faster than an array."""
        offsets = pa.array(self.bounds * self.flat.itemsize, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), len(self.bounds) - 1, [None, offsets, pa.py_buffer(self.flat)]
        )

    def unlisted(self, words: TokenizedTexts) -> pa.Array:
        """Return the OOV words of each text, in order."""
        oov_indices = np.flatnonzero(self.flat < 0)
        return pa.ListArray.from_arrays(
            np.searchsorted(oov_indices, self.bounds).astype(np.int32),
            words.flat.take(oov_indices),
        )

    def locate(self, matches: pa.Array) -> tuple[np.ndarray, pa.StructArray]:
        """Return the index in ``flat`` of each entry matched by ``lookup_oov_words``, along with the entries."""
        oov_indices = np.flatnonzero(self.flat < 0)
        entries = matches.flatten()
        text_offsets = np.repeat(
            np.searchsorted(oov_indices, self.bounds[:-1]),
            pc.list_value_length(matches).fill_null(0).to_numpy(),
        )
        return oov_indices[text_offsets + entries.field("place").to_numpy()], entries


def lookup_oov_words(df: DataFrame, lookup_table: DataFrame) -> DataFrame:
    """Replace each row's ``unlisted`` words with their matches in a materialized table with one row per ``word``.

    The new ``found`` column is an unordered array of structs holding the table's other columns and the word's index
    in the list (``place``), or null if nothing matched.
    """
    df = store(df.withColumn("row_no", monotonically_increasing_id()))
    oov_words = df.select("row_no", posexplode("unlisted").alias("place", "word"))
    matches = (
        join_by_size(oov_words, lookup_table, "word", "inner")
        .drop("word")
        .repartition("row_no")
    )
    matches_by_row = matches.groupBy("row_no").agg(
        collect_list(struct(*matches.drop("row_no").columns)).alias("found")
    )
    return (
        df.drop("unlisted")
        .join(matches_by_row.hint("merge"), "row_no", "left")
        .drop("row_no")
    )


def count_words(
    docs: DataFrame, tokenize: Callable[[pa.Array], TokenizedTexts] = split_words
) -> DataFrame:
    """Return each distinct ``word`` with its ``count``. Each task shuffles a word only once, however frequent it is."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in iter_text_slices(batches):
            yield pa.record_batch(
                pc.value_counts(tokenize(texts).flat).flatten(), ["word", "count"]
            )

    partial_counts = docs.select(text_or_empty()).mapInArrow(
        count_partition, "word string, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def get_frequent_words(word_counts: DataFrame, max_words: int) -> pa.Table:
    """Return up to ``max_words`` rows of the materialized ``word_counts``, most frequent first.

    Words with the same count are either all included or all excluded.
    """
    eligible = word_counts.filter(octet_length("word") <= MAX_WORD_BYTES)
    histogram = (
        eligible.groupBy("count")
        .agg(count("*").alias("words"))
        .orderBy(desc("count"))
        .limit(max_words)
        .collect()
    )
    n_bins = len(
        list(
            takewhile(
                lambda n_words: n_words <= max_words,
                accumulate(row["words"] for row in histogram),
            )
        )
    )
    frequent = eligible.filter(
        col("count") >= histogram[n_bins - 1]["count"] if n_bins else lit(False)
    )
    return frequent.toArrow().sort_by([("count", "descending"), ("word", "ascending")])


def aggregate_cell_counts(
    docs: DataFrame, n_cells: int, update: Callable[[np.ndarray, pa.Array], None]
) -> DataFrame:
    """Return the ``total`` of each nonzero ``cell`` in a fixed-size table that ``update`` modifies per slice of texts.

    Each task accumulates a local table, and Spark sums the partial results.
    """

    def to_sparse_batches(table: np.ndarray) -> list[pa.RecordBatch]:
        nonzero_cells = np.flatnonzero(table)
        return pa.table(
            {"cell": nonzero_cells, "total": table[nonzero_cells]}
        ).to_batches(100_000)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        table = np.zeros(n_cells, np.int32)
        for texts in iter_text_slices(batches):
            update(table, texts)
            if (
                table.max() >= _CELL_FLUSH_THRESHOLD
                or table.min() <= -_CELL_FLUSH_THRESHOLD
            ):
                yield from to_sparse_batches(table)
                table.fill(0)
        yield from to_sparse_batches(table)

    partial_totals = docs.select(text_or_empty()).mapInArrow(
        aggregate_partition, "cell long, total int"
    )
    return partial_totals.groupBy("cell").agg(F.sum("total").alias("total"))
