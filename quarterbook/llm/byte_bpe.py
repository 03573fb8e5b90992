"""Byte-level BPE that encodes each distinct word in the corpus only once.

Encoding splits the corpus into blocks and each block into pre-tokens, called words here. Each block is dictionary
encoded: a *slot* is the index of a distinct word, and the *layout* lists the slot at each position. The words are
exploded and shuffled, each distinct one is encoded once, the IDs are joined back, and each block is reassembled by
position. Words are deduplicated within a block before the shuffle, so frequent words do not become hot keys, and
the positions are shuffled only once, compressed.

Decoding joins the IDs to a broadcast lookup table of token bytes and needs no shuffle.
"""

import base64
import heapq
import itertools
import re
import sys
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, col, struct
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructType

from quarterbook.llm.batches import (
    limit_arrow_batch_size,
    slice_by_bytes,
    to_numpy_mask,
    rebatch_by_size,
    slice_by_offsets,
    get_byte_buffers,
    release_memory,
)
from quarterbook.llm.corpus import scratch, store, unpack_rows, text_or_empty

# The standard byte-level pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Pin letter and digit classes to this Unicode version to match tiktoken, even if the installed tables are newer.
UNICODE_VERSION = "16.0"

# A task holds one block in memory at a time. Larger blocks shuffle fewer duplicate words.
BLOCK_BYTES = 16 * 1024 * 1024

_WORD_LIST_TYPE = pa.list_(pa.string())
_MATCH_BYTES = 16 * 1024
_MAX_CHUNK_ITEMS = 256 * 1024
_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()
_NONCHARACTER = "\uffff"


class _PreTokenizer(NamedTuple):
    """Splits text with ``pattern``, treating characters that match ``unknown`` as neither letters nor digits."""

    pattern: str
    unknown: str

    def match(self, texts: pa.Array) -> pa.ListArray:
        """Return the words of each text."""
        word_re = regex.compile(self.pattern)
        unknown_re = re.compile(self.unknown)

        def find_words(text: str) -> list[str]:
            if text.isascii() or not unknown_re.search(text):
                return word_re.findall(text, concurrent=False)
            return [
                text[match.start() : match.end()]
                for match in word_re.finditer(unknown_re.sub(_NONCHARACTER, text))
            ]

        chunks = (
            texts[row_slice].to_pylist()
            for row_slice in slice_by_bytes(texts, _MATCH_BYTES)
        )
        matches = [
            pa.array(list(map(find_words, chunk)), _WORD_LIST_TYPE) for chunk in chunks
        ]
        return pa.chunked_array(matches, _WORD_LIST_TYPE).combine_chunks()


class _TokenizedBlock(NamedTuple):
    """A dictionary-encoded block of rows: its distinct ``words``, the slot at each position, and the row offsets."""

    name: int
    rows: pa.Array
    words: pa.Array
    layout: np.ndarray
    bounds: np.ndarray


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a local rank file with one base64-encoded token and its ID per line."""
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, lines))
        }


def encode_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode one word as token IDs, merging the lowest-ranked adjacent pair first and the leftmost on a tie."""
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    # Segments are indexed by start offset; an end of 0 marks a segment merged into its left neighbor.
    ends = [*range(1, size + 1), 0]
    prev_starts = list(range(-1, size))
    merge_heap = [
        (rank, pos, pos + 2)
        for pos in range(size - 1)
        if (rank := get_rank(word[pos : pos + 2])) is not None
    ]
    heapq.heapify(merge_heap)
    while merge_heap:
        _, start, end = heapq.heappop(merge_heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heapq.heappush(merge_heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heapq.heappush(merge_heap, (rank, start, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Replace each row's ``text`` with its token ``ids``. There are no special tokens.

    Null and empty texts give an empty array, and duplicate rows are preserved. ``ranks`` must cover all 256 bytes.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a rank for each of the 256 bytes"
        )
    limit_arrow_batch_size(docs.sparkSession)
    passthrough_cols = struct("*").dropFields("text", "ids")
    input_df = _with_stable_partitions(
        docs.select(text_or_empty().alias("text"), passthrough_cols.alias("row"))
    )
    row_type = input_df.schema["row"].dataType
    id_type = np.min_scalar_type(max(ranks.values()))
    splitter = _PreTokenizer(pattern, _unassigned_chars_pattern(docs.sparkSession))

    def explode_words(block: _TokenizedBlock) -> pa.RecordBatch:
        slots = np.arange(len(block.words), dtype=np.int32)
        return pa.record_batch(
            {
                "block": np.full(len(slots), block.name),
                "slot": slots,
                "word": block.words,
            }
        )

    def pack_layout(block: _TokenizedBlock) -> pa.RecordBatch:
        row_list = pa.ListArray.from_arrays([0, len(block.rows)], block.rows)
        compressed_cols = {
            "layout": [_compress_ints(block.layout)],
            "bounds": [_compress_ints(block.bounds)],
        }
        return pa.record_batch(
            {"block": [block.name], "rows": row_list, **compressed_cols}
        )

    def map_blocks(
        convert: Callable[[_TokenizedBlock], pa.RecordBatch], schema: StructType | str
    ) -> DataFrame:
        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Use map(), since a loop variable would keep the previous block in memory while the next is built.
            blocks = map(
                _block,
                itertools.count(),
                rebatch_by_size(batches, block_bytes),
                itertools.repeat(splitter),
            )
            yield from map(convert, blocks)
            release_memory()

        return input_df.mapInArrow(process_partition, schema)

    def encode_words(words: pa.Array) -> pa.Array:
        return pa.array(
            [
                np.array(encode_word(word, ranks), id_type).tobytes()
                for word in words.to_pylist()
            ]
        )

    def reassemble_block(block: pa.Table, encoded_words: pa.Table) -> pa.Table:
        release_memory()
        layout, offsets = (
            _decompress_ints(block[name][0].as_py()) for name in ("layout", "bounds")
        )
        data, byte_offsets = get_byte_buffers(
            encoded_words.sort_by("slot")["ids"].combine_chunks()
        )
        ids_by_slot = _build_list_array(
            byte_offsets // id_type.itemsize, data.view(id_type).astype(np.int32)
        )
        return pa.table(
            {
                "row": block["rows"][0].values,
                "ids": _gather_and_concat(ids_by_slot, layout, offsets),
            }
        )

    with scratch(docs.sparkSession) as store_result:
        words_df = store(map_blocks(explode_words, "block long, slot int, word binary"))
        vocabulary_df = (
            words_df.select("word")
            .distinct()
            .withColumn("ids", arrow_udf(encode_words, "binary")("word"))
        )
        encoded_words_df = store_result(
            words_df.join(store(vocabulary_df), "word").drop("word")
        )

    layout_schema = (
        StructType().add("block", LongType()).add("rows", ArrayType(row_type))
    )
    layouts_df = map_blocks(
        pack_layout,
        layout_schema.add("layout", BinaryType()).add("bounds", BinaryType()),
    )
    output_schema = (
        StructType().add("row", row_type).add("ids", ArrayType(IntegerType()))
    )
    assembled_df = (
        layouts_df.groupBy("block")
        .cogroup(encoded_words_df.groupBy("block"))
        .applyInArrow(reassemble_block, output_schema)
    )
    return unpack_rows(assembled_df, {"ids": col("ids")})


def decode(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode each row's ``ids`` into a binary ``decoded`` column.

    A null or empty array gives empty bytes, and a null or out-of-vocabulary ID gives U+FFFD. The token table is
    broadcast, since its size depends only on the vocabulary. Tasks look up whole columns of IDs in it, because
    exploding to one Spark row per token costs more than the rest of a round trip.
    """
    limit_arrow_batch_size(encoded_df.sparkSession)
    token_table = pa.table(
        {
            "id": pa.array(ranks.values(), pa.int32()),
            "token": pa.array(ranks.keys(), pa.binary()),
        }
    )
    broadcast_tokens = encoded_df.sparkSession.sparkContext.broadcast(token_table)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = broadcast_tokens.value
        for ids in batches:
            for chunk in (
                ids[row_slice]
                for row_slice in slice_by_offsets(
                    ids.offsets.to_numpy(), _MAX_CHUNK_ITEMS
                )
            ):
                token_bytes = (
                    tokens["token"]
                    .take(pc.index_in(chunk.flatten(), tokens["id"]))
                    .fill_null(_REPLACEMENT_BYTES)
                )
                offsets = chunk.offsets.to_numpy()
                yield pc.binary_join(
                    _build_list_array(
                        offsets - offsets[0], token_bytes.combine_chunks()
                    ),
                    b"",
                )
            release_memory()

    ids = coalesce("ids", array()).cast("array<int>")
    return encoded_df.withColumn("decoded", arrow_udf(decode_batches, "binary")(ids))


def _unassigned_chars_pattern(spark: SparkSession) -> str:
    """Build a regex matching any character unassigned in ``UNICODE_VERSION``, using Spark's bundled ICU tables."""
    assigned_chars = spark._jvm.com.ibm.icu.text.UnicodeSet(
        f"[:age={UNICODE_VERSION}:]"
    ).remove(sys.maxunicode)
    return "[^" + assigned_chars.toPattern(True).removeprefix("[")


def _with_stable_partitions(df: DataFrame) -> DataFrame:
    """Return ``df`` with partitioning and row order that are the same on every read.

    A scan is planned once, since its splits depend on the available executors. Shuffle output is materialized first.
    """
    jdf, spark = df._jdf, df.sparkSession
    jrdd = jdf.rdd()
    has_stable_order = str(jrdd.outputDeterministicLevel()) == "DETERMINATE"
    if not (has_stable_order and jdf.queryExecution().analyzed().deterministic()):
        jrdd = store(df)._jdf.rdd()
    return DataFrame(
        spark._jsparkSession.createDataFrame(jrdd, jdf.schema().asNullable()), spark
    )


def _block(
    number: int, parts: list[pa.RecordBatch], splitter: _PreTokenizer
) -> _TokenizedBlock:
    """Build a task's block ``number``. Its join key hashes its words, so a layout never joins another block's IDs."""
    words, slots = _pretokenize([part["text"] for part in parts], splitter)
    release_memory()
    rows = pa.concat_arrays([part["row"] for part in parts])
    hasher = xxhash.xxh64(seed=TaskContext.get().partitionId() << 32 | number)
    for buffer in get_byte_buffers(words):
        hasher.update(buffer)
    return _TokenizedBlock(
        hasher.intdigest() >> 1,
        rows,
        words,
        slots.values.to_numpy(),
        slots.offsets.to_numpy(),
    )


def _pretokenize(
    texts: list[pa.Array], splitter: _PreTokenizer
) -> tuple[pa.Array, pa.ListArray]:
    """Return the distinct words in ``texts``, and each text as a list of slots.

    With the default pattern, texts are first split at guaranteed word boundaries and the pieces are deduplicated.
    The pattern then runs only on the few distinct pieces that are not a plain run of letters.
    """
    if splitter.pattern != SPLIT_PATTERN:
        return _dictionary_encode_words(splitter.match(pa.concat_arrays(texts)))
    split_chunks = [
        _split_at_word_boundaries(chunk[row_slice])
        for chunk in texts
        for row_slice in slice_by_bytes(chunk, _MAX_CHUNK_ITEMS)
    ]
    offsets = np.cumsum(
        np.concatenate([[0], *(np.diff(chunk.offsets) for chunk in split_chunks)])
    )
    pieces = (
        pa.chunked_array([chunk.values for chunk in split_chunks])
        .dictionary_encode()
        .combine_chunks()
    )

    is_word = to_numpy_mask(pc.match_substring_regex(pieces.dictionary, r"^ ?\pL+$"))
    single_words = _build_list_array(
        np.arange(is_word.sum() + 1), pieces.dictionary.filter(is_word)
    )
    words, slots_by_piece = _dictionary_encode_words(
        pa.concat_arrays(
            [single_words, splitter.match(pieces.dictionary.filter(~is_word))]
        )
    )
    piece_indices = (
        np.where(is_word, np.cumsum(is_word), len(single_words) + np.cumsum(~is_word))
        - 1
    )
    return (
        words,
        _gather_and_concat(
            slots_by_piece.take(piece_indices), pieces.indices, offsets
        ).combine_chunks(),
    )


def _split_at_word_boundaries(texts: pa.Array) -> pa.ListArray:
    """Split texts without copying, at a space after visible ASCII or at a byte below ``A`` after an ASCII letter."""
    data, offsets = get_byte_buffers(texts)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_visible = data - np.uint8(ord("!")) <= ord("~") - ord("!")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (data[1:] == ord(" ")) | is_letter[:-1] & (
        data[1:] < ord("A")
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pieces = pa.StringArray.from_buffers(
        len(boundaries) - 1,
        pa.array(boundaries, pa.int32()).buffers()[1],
        pa.py_buffer(data),
    )
    return _build_list_array(np.searchsorted(boundaries, offsets), pieces)


def _dictionary_encode_words(matches: pa.ListArray) -> tuple[pa.Array, pa.ListArray]:
    words = matches.flatten().cast(pa.binary()).dictionary_encode()
    return words.dictionary, _build_list_array(
        matches.offsets.to_numpy(), words.indices
    )


def _gather_and_concat(
    lists: pa.ListArray, indices: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ChunkedArray:
    """Gather the list at each index, and concatenate the gathered lists between consecutive offsets."""
    chunks = []
    for row_slice in slice_by_offsets(offsets, _MAX_CHUNK_ITEMS):
        chunk_offsets = offsets[row_slice.start : row_slice.stop + 1]
        gathered = lists.take(indices[chunk_offsets[0] : chunk_offsets[-1]])
        chunks.append(
            _build_list_array(
                gathered.offsets.to_numpy()[chunk_offsets - chunk_offsets[0]],
                gathered.values,
            )
        )
    return pa.chunked_array(chunks)


def _build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress 32-bit integers. Bytes are grouped by significance first, since the high bytes are mostly zero."""
    return zstandard.compress(
        values.astype("<i4", copy=False).view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_ints(data: bytes) -> np.ndarray:
    return np.frombuffer(
        np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T.tobytes(),
        "<i4",
    )
