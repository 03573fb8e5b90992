"""A quality classifier over random-indexing word vectors (Kanerva et al., 2000; Sahlgren, 2005).

Each word has a fixed sparse *index vector* derived from a hash of the whole word. Its *word vector* is the sum of its
neighbours' index vectors across the corpus, which requires neither labels nor a co-occurrence table. A document is
represented by pooling its word vectors, and ``network`` maps the result to a calibrated probability. The text is the
only input to the score.

Texts are processed in *blocks*, and the vocabulary is hash-partitioned into *shards*; both counts scale with the
corpus. The data exchanged between a block and a shard is shuffled as one compressed row in each direction. Words are
deduplicated within each block before the shuffle, so frequent words do not become hot keys.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from quarterbook.llm.batches import (
    to_numpy_mask,
    rebatch_by_size,
    slice_by_offsets,
    release_memory,
    split_words,
    iter_text_slices,
)
from quarterbook.llm.corpus import (
    join_by_size,
    document_key,
    pack_rows,
    scratch,
    store,
    unpack_rows,
    text_or_empty,
)
from quarterbook.llm.lexicon import Codes, get_frequent_words
from quarterbook.llm.network import Network, fit_network
from quarterbook.llm.packing import (
    pack_integers,
    pack_words,
    unpack_integers,
    unpack_words,
)

DIMENSIONS = 48
NONZEROS = 4

# Number of frequent words whose vectors are broadcast to tasks. All other vectors are looked up with a join.
LISTED_WORDS = 100_000

# The network is fitted in a single process on at most this many labelled documents, sampled by ID hash.
MAX_TRAINING_ROWS = 20_000

# A task holds one block of text in memory at a time. The vocabulary gets one shard per SHARD_BYTES of input text.
BLOCK_BYTES = 8 * 1024 * 1024
SHARD_BYTES = 16 * 1024 * 1024

# The vectors for a text's rare words are larger than the text itself, so large inputs are pooled in up to this many
# passes. Each pass processes a subset of the rows, and its shuffle files are freed before the next pass starts.
PASSES = 4

_MIN_SHARDS_PER_PASS = 4
_WORDS_AT_ONCE = 2048
_CODES_AT_ONCE = 128 * 1024
_CONTEXTS = "shard long, words binary, counts binary, sums binary"
_BLOCKS = "codes binary, sizes binary, wanted array<struct<shard: long, words: binary>>"
_WANTED = pa.list_(pa.struct({"shard": pa.int64(), "words": pa.binary()}))
_ANSWERS = pa.schema({"block": pa.int64(), "shard": pa.int64(), "sums": pa.binary()})


class WordVectors(NamedTuple):
    """Word vectors for a corpus vocabulary.

    ``contexts`` is a materialized table with one row per non-empty shard, out of ``shards`` in total. Each row holds
    the packed ``words``, their ``counts`` and the ``sums`` of their neighbours' index vectors. ``common`` is the total
    of all those sums. ``vectors`` holds precomputed vectors for the frequent words in ``listed``.
    """

    contexts: DataFrame
    shards: int
    common: np.ndarray
    listed: pa.Array
    vectors: np.ndarray

    def width(self) -> int:
        """Return the number of features per text."""
        return self.vectors.shape[1] + 4

    def pool(
        self,
        docs: DataFrame,
        transform: Callable[[np.ndarray], pa.Array],
        result_type: str,
    ) -> DataFrame:
        """Replace ``text`` with ``pooled``, the result of applying ``transform`` to the text's features.

        Out-of-vocabulary words get a zero vector. The result is materialized. ``docs`` is scanned once per pass,
        so it must be deterministic.
        """
        rows = docs.select(
            text_or_empty().alias("text"),
            struct("*").withField("text", lit("")).alias("row"),
        )
        required_shards = _estimate_num_shards(docs)
        num_passes = min(PASSES, math.ceil(required_shards / _MIN_SHARDS_PER_PASS))
        pass_results = []
        for pass_index in range(num_passes):
            with scratch(docs.sparkSession) as retain:
                blocks = store(
                    self._blocks(
                        rows.filter(pmod(xxhash64("text"), num_passes) == pass_index)
                    )
                )
                lookups = self._answers(
                    blocks, copies=math.ceil(required_shards / self.shards)
                )
                pass_results.append(
                    retain(self._pooled(blocks, lookups, transform, result_type))
                )
        return unpack_rows(
            reduce(DataFrame.union, pass_results), {"pooled": col("pooled")}
        ).drop("text")

    def _blocks(self, rows: DataFrame) -> DataFrame:
        """Group ``rows`` into blocks, each with its word ``codes`` and the rare words to look up per shard (``wanted``).

        Codes index the broadcast words first, followed by the ``wanted`` words in request order.
        """
        broadcast_words = self.listed
        num_shards = self.shards

        def encode_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
            vocab, encoded = _dictionary_encode_words(batches)
            codes = pc.index_in(vocab, broadcast_words).fill_null(-1).to_numpy().copy()
            rare_indices = np.flatnonzero(codes < 0)
            rare_words = vocab.take(rare_indices).to_numpy(zero_copy_only=False)
            requests, next_code = [], len(broadcast_words)
            for shard, indices in _partition_by_shard(rare_words, num_shards):
                requests.append(
                    {"shard": shard, "words": pack_words(rare_words[indices])}
                )
                codes[rare_indices[indices]] = next_code + np.arange(len(indices))
                next_code += len(indices)
            block_rows = pa.concat_arrays([batch["row"] for batch in batches])
            packed = {
                "codes": [pack_integers(codes[encoded.flat])],
                "sizes": [pack_integers(np.diff(encoded.bounds))],
            }
            nested_rows = pa.ListArray.from_arrays([0, len(block_rows)], block_rows)
            return pa.record_batch(
                {**packed, "wanted": pa.array([requests], _WANTED), "rows": nested_rows}
            )

        schema = StructType.fromDDL(_BLOCKS).add(
            "rows", ArrayType(rows.schema["row"].dataType)
        )
        return _map_blocks(rows, encode_block, schema).withColumn(
            "block", monotonically_increasing_id()
        )

    def _answers(self, blocks: DataFrame, copies: int) -> DataFrame:
        """Look up the context ``sums`` of the words each ``block`` requests from each ``shard``, in request order.

        Blocks are salted across ``copies`` replicas of each shard so that groups stay small at any input size.
        """
        dimensions = len(self.common)

        def lookup_sums(requests: pa.Table, shard: pa.Table) -> pa.Table:
            words = unpack_words(requests["words"])
            sums = _unpack_sums(shard["sums"], dimensions)
            indices = pc.index_in(
                words.flatten(), unpack_words(shard["words"]).flatten()
            ).fill_null(len(sums))
            padded_sums = np.pad(sums, ((0, 1), (0, 0)))
            packed_sums = [
                pack_integers(padded_sums[idx])
                for idx in _split_by_list_offsets(indices, words)
            ]
            release_memory()
            return pa.table(
                [requests["block"], requests["shard"], packed_sums], schema=_ANSWERS
            )

        requests_df = blocks.select(
            "block", pmod(F.hash("block"), copies).alias("copy"), inline("wanted")
        )
        replicas_df = self.contexts.select(
            "shard",
            "words",
            "sums",
            expr(f"explode(sequence(0, {copies - 1})) AS copy"),
        )
        cogrouped = requests_df.groupBy("shard", "copy").cogroup(
            replicas_df.groupBy("shard", "copy")
        )
        return cogrouped.applyInArrow(
            lookup_sums, "block long, shard long, sums binary"
        )

    def _pooled(
        self,
        blocks: DataFrame,
        lookups: DataFrame,
        transform: Callable[[np.ndarray], pa.Array],
        result_type: str,
    ) -> DataFrame:
        """Return each ``row`` in the blocks with the result of applying ``transform`` to its features."""
        global_sum = self.common
        broadcast_vectors = self.vectors

        def pool_block(block: pa.Table, block_lookups: pa.Table) -> pa.Table:
            codes, sizes = (
                unpack_integers(block[name][0].as_py()) for name in ("codes", "sizes")
            )
            offsets = np.append(0, np.cumsum(sizes))
            sums = _unpack_sums(block_lookups.sort_by("shard")["sums"], len(global_sum))
            rare_vectors = (
                _normalize_context_sums(sums[i : i + _WORDS_AT_ONCE], global_sum)
                for i in range(0, len(sums), _WORDS_AT_ONCE)
            )
            vectors = np.concatenate([broadcast_vectors, *rare_vectors])
            results = []
            for row_slice in slice_by_offsets(offsets, _CODES_AT_ONCE):
                bounds = offsets[row_slice.start : row_slice.stop + 1]
                results.append(
                    transform(
                        _compute_text_features(
                            vectors,
                            Codes(codes[bounds[0] : bounds[-1]], bounds - bounds[0]),
                        )
                    )
                )
            release_memory()
            return pa.table(
                {"pooled": pa.concat_arrays(results), "row": block["rows"][0].values}
            )

        schema = StructType.fromDDL(f"pooled {result_type}").add(
            "row", blocks.schema["rows"].dataType.elementType
        )
        return (
            blocks.drop("wanted")
            .groupBy("block")
            .cogroup(lookups.groupBy("block"))
            .applyInArrow(pool_block, schema)
        )


class QualityClassifier(NamedTuple):
    """Word vectors and the network trained on their pooled features."""

    words: WordVectors
    network: Network


def learn_word_vectors(
    docs: DataFrame,
    dimensions: int = DIMENSIONS,
    seed: int = 0,
    listed_words: int = LISTED_WORDS,
) -> WordVectors:
    """Learn case-sensitive word vectors by summing the index vectors of each word's left and right neighbours.

    ``listed_words`` only controls how many vectors are broadcast to tasks rather than joined.
    """
    num_shards = _estimate_num_shards(docs)

    def merge_shard(partials: pa.Table) -> pa.Table:
        release_memory()
        return _merge_context_sums(partials, dimensions)

    def unpack_word_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in _iter_single_row_batches(batches):
            counts = unpack_integers(shard["counts"][0].as_py()).astype(np.int64)
            yield pa.record_batch(
                {
                    "word": unpack_words(shard["words"]).flatten().cast(pa.binary()),
                    "count": counts,
                }
            )

    partial_sums = _map_blocks(
        docs.select(text_or_empty().alias("text")),
        lambda batches: _compute_context_sums(batches, num_shards, dimensions, seed),
        _CONTEXTS,
    )
    contexts = store(partial_sums.groupBy("shard").applyInArrow(merge_shard, _CONTEXTS))
    word_counts = contexts.select("words", "counts").mapInArrow(
        unpack_word_counts, "word binary, count long"
    )
    frequent_words = (
        get_frequent_words(word_counts, listed_words)["word"]
        .combine_chunks()
        .cast(pa.large_binary())
    )

    def summarize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_single_row_batches(batches):
            words = unpack_words(shard["words"]).flatten()
            sums = _unpack_sums(shard["sums"], dimensions)
            is_frequent = to_numpy_mask(pc.is_in(words, frequent_words))
            word_list = pa.ListArray.from_arrays(
                [0, is_frequent.sum()], words.filter(is_frequent).cast(pa.binary())
            )
            yield pa.record_batch(
                {
                    "listed": word_list,
                    "sums": [pack_integers(sums[is_frequent])],
                    "total": [sums.sum(axis=0)],
                }
            )

    summary = contexts.mapInArrow(
        summarize_shards, "listed array<binary>, sums binary, total array<long>"
    ).toArrow()
    broadcast_words, shard_totals = (
        summary[name].combine_chunks().flatten() for name in ("listed", "total")
    )
    global_sum = (
        shard_totals.to_numpy().reshape(-1, dimensions).sum(axis=0).astype(np.float64)
    )
    vectors = _normalize_context_sums(
        _unpack_sums(summary["sums"], dimensions), global_sum
    )
    return WordVectors(
        contexts,
        num_shards,
        global_sum,
        broadcast_words.cast(pa.large_binary()),
        vectors,
    )


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    seed: int = 0,
) -> QualityClassifier:
    """Learn word vectors from all ``docs`` and fit the network on those with a ``label`` of 0 or 1 in ``labels``.

    Labels are joined on ``doc_id``. Null IDs, other label values and IDs with conflicting labels are ignored.
    Duplicate rows count once. If there are no labels, every score is 0.5.
    """
    word_vectors = learn_word_vectors(docs, seed=seed)
    sort_keys = xxhash64(lit(seed), "doc_id"), "doc_id"
    valid_labels = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    # Downsample first; otherwise every task would send a full sample to the single task that applies the limit.
    candidates = consistent_labels.filter(
        pmod(sort_keys[0], max(consistent_labels.count(), 1))
        < 2 * max_training_rows + 100
    )
    sampled_labels = candidates.orderBy(*sort_keys).limit(max_training_rows)

    def to_list_array(features: np.ndarray) -> pa.Array:
        return pa.array(list(features.astype(np.float32)), pa.list_(pa.float32()))

    with scratch(docs.sparkSession):
        labelled_docs = docs.select("doc_id", "text").join(
            broadcast(store(sampled_labels)), "doc_id"
        )
        pooled = word_vectors.pool(
            labelled_docs, to_list_array, "array<float>"
        ).withColumnRenamed("pooled", "features")
        sample = (
            pooled.distinct()
            .orderBy(*sort_keys, "features")
            .limit(max_training_rows)
            .toArrow()
        )
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, word_vectors.width())
    )
    return QualityClassifier(
        word_vectors,
        fit_network(features.astype(np.float64), sample["label"].to_numpy(), seed),
    )


def score(docs: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Add a ``score`` column with the probability of label 1. All texts without words get the same score."""
    word_vectors, network = classifier

    def predict_proba(features: np.ndarray) -> pa.Array:
        # Round because the last digits of a matrix product depend on how the rows are batched.
        return pa.array(network.probabilities(features).round(10))

    with scratch(docs.sparkSession) as retain:
        pooled = word_vectors.pool(
            docs.select(document_key(), "text"), predict_proba, "double"
        )
        scores = retain(pooled.groupBy("key").agg(F.min("pooled").alias("score")))
    return unpack_rows(
        join_by_size(pack_rows(docs), scores, "key"), {"score": col("score")}
    )


def _estimate_num_shards(docs: DataFrame) -> int:
    (total_bytes,) = docs.agg(F.sum(octet_length("text"))).first()
    return math.ceil((total_bytes or 1) / SHARD_BYTES)


def _map_blocks(
    rows: DataFrame,
    func: Callable[[list[pa.RecordBatch]], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in map(func, rebatch_by_size(batches, BLOCK_BYTES)):
            release_memory()
            yield result

    return rows.mapInArrow(map_partition, schema)


def _iter_single_row_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (batch[i : i + 1] for batch in batches for i in range(batch.num_rows))


def _dictionary_encode_words(batches: list[pa.RecordBatch]) -> tuple[pa.Array, Codes]:
    """Return a block's distinct words and its texts encoded as indices into them."""
    tokenized = [split_words(texts) for texts in iter_text_slices(batches)]
    encoded = (
        pa.chunked_array([words.flat for words in tokenized])
        .dictionary_encode()
        .combine_chunks()
    )
    offsets = np.cumsum(np.concatenate([[0], *(words.sizes() for words in tokenized)]))
    return encoded.dictionary.cast(pa.large_binary()), Codes(
        encoded.indices.to_numpy(), offsets
    )


def _hash_words(words: np.ndarray, seed: int) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh64_intdigest, words, repeat(seed)), np.uint64, len(words)
    )


def _partition_by_shard(
    words: np.ndarray, num_shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Hash-partition words and return ``(shard, word indices)`` for each non-empty shard, in shard order."""
    shard_ids = (_hash_words(words, 0) >> 32) % num_shards
    order = np.argsort(shard_ids, kind="stable")
    unique_shards, starts = np.unique(shard_ids[order], return_index=True)
    return zip(unique_shards.tolist(), np.split(order, starts[1:]))


def _split_by_list_offsets(values: pa.Array, lists: pa.ListArray) -> list[np.ndarray]:
    """Split flat ``values`` into one array per list, using the offsets of ``lists``."""
    return np.split(values.to_numpy(), lists.offsets.to_numpy())[1:-1]


def _compute_context_sums(
    batches: list[pa.RecordBatch], num_shards: int, dimensions: int, seed: int
) -> pa.RecordBatch:
    """Return a block's distinct words, their counts and their summed neighbour index vectors, grouped by shard."""
    vocab, (word_ids, offsets) = _dictionary_encode_words(batches)
    words = vocab.to_numpy(zero_copy_only=False)
    counts = np.bincount(word_ids)
    hashes = _hash_words(words, seed)
    has_previous = np.ones(len(word_ids) + 1, bool)
    has_previous[offsets] = False
    left_ids = word_ids[:-1][has_previous[1:-1]]
    right_ids = word_ids[1:][has_previous[1:-1]]
    sums = np.zeros(
        len(vocab) * dimensions, np.min_scalar_type(-NONZEROS * len(word_ids) - 1)
    )
    for i in range(NONZEROS):
        positions = (hashes // dimensions**i % dimensions).astype(np.int64)
        for targets, neighbours in ((left_ids, right_ids), (right_ids, left_ids)):
            np.add.at(
                sums,
                targets * np.int64(dimensions) + positions[neighbours],
                sums.dtype.type((-1) ** i),
            )
    sums = sums.reshape(-1, dimensions)
    indices_by_shard = dict(_partition_by_shard(words, num_shards))
    columns = {
        "words": (pack_words, words),
        "counts": (pack_integers, counts),
        "sums": (pack_integers, sums),
    }
    packed = {
        name: pa.array(
            [pack(values[indices]) for indices in indices_by_shard.values()],
            pa.binary(),
        )
        for name, (pack, values) in columns.items()
    }
    return pa.record_batch(
        {"shard": pa.array(indices_by_shard.keys(), pa.int64()), **packed}
    )


def _merge_context_sums(partials: pa.Table, dimensions: int) -> pa.Table:
    """Merge a shard's per-block partial aggregates into a single row."""
    words = unpack_words(partials["words"])
    encoded = words.flatten().dictionary_encode()
    counts = np.zeros(len(encoded.dictionary), np.int64)
    sums = np.zeros((len(counts), dimensions), np.int64)
    for indices, row in zip(
        _split_by_list_offsets(encoded.indices, words),
        partials.select(["counts", "sums"]).to_pylist(),
    ):
        counts[indices] += unpack_integers(row["counts"])
        sums[indices] += unpack_integers(row["sums"]).reshape(-1, dimensions)
    packed = (
        pack_words(encoded.dictionary.to_numpy(zero_copy_only=False)),
        pack_integers(counts),
        pack_integers(sums),
    )
    return pa.table(
        [partials["shard"][:1], *([blob] for blob in packed)], schema=partials.schema
    )


def _unpack_sums(packed: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Unpack and concatenate context sums into a matrix with one row per word."""
    return np.concatenate(
        [np.zeros(0, np.int8), *map(unpack_integers, packed.to_pylist())]
    ).reshape(-1, dimensions)


def _normalize_context_sums(sums: np.ndarray, global_sum: np.ndarray) -> np.ndarray:
    sums = sums.astype(np.float32)
    # All words co-occur with the most frequent ones. Subtract that shared component to leave what distinguishes them.
    has_context = sums.any(axis=1, keepdims=True)
    return _l2_normalize(
        (_l2_normalize(sums) - _l2_normalize(global_sum[None]).astype(np.float32))
        * has_context
    )


def _compute_text_features(vectors: np.ndarray, codes: Codes) -> np.ndarray:
    """Return each text's mean word vector and dispersion statistics, or zeros for a text without words.

    The mean does not capture repetition, so four features are appended: its norm, its log-scaled squared norm relative
    to sampling error, the variance of the vectors, and the mean squared distance between consecutive vectors.
    """
    features = np.zeros((len(codes.bounds) - 1, vectors.shape[1] + 4))
    for row, word_ids in zip(features, np.split(codes.flat, codes.bounds[1:-1])):
        total = np.zeros(vectors.shape[1])
        sum_squares = 0.0
        sum_squared_diffs = 0.0
        for start in range(0, len(word_ids), _WORDS_AT_ONCE):
            chunk_with_next = vectors[word_ids[start : start + _WORDS_AT_ONCE + 1]]
            chunk = chunk_with_next[:_WORDS_AT_ONCE]
            diffs = chunk_with_next[1:] - chunk_with_next[:-1]
            total += chunk.sum(axis=0)
            sum_squares += float(np.einsum("ij,ij", chunk, chunk))
            sum_squared_diffs += float(np.einsum("ij,ij", diffs, diffs))
        count = max(len(word_ids), 1)
        mean = total / count
        sq_norm = mean @ mean
        row[:] = (
            *mean,
            np.sqrt(sq_norm),
            np.log1p(sq_norm * count),
            sum_squares / count - sq_norm,
            sum_squared_diffs / count,
        )
    return features


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
