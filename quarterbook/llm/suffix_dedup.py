"""Exact substring deduplication: remove every byte sequence that already occurs earlier in the corpus.

A *window* is a substring of the threshold length. It is a duplicate if an earlier suffix has the same rank at that
length, which ``suffix_ranks`` computes by prefix doubling. One row per byte would shuffle 100 times the corpus size,
so the text is first prefiltered to the parts that need ranking, much like prefix-free parsing before a suffix sort.

Each window has an *anchor* (minimizer), the minimum hash of its shorter substrings, so equal windows have equal
anchors. Consecutive windows with the same anchor form a *segment*. The prefilter is lossless:

* a segment whose anchor occurs once contains only unique windows and is dropped;
* a segment that is byte-identical to an earlier one has the same ranks, so only the earliest is kept for ranking;
* if no other segment now shares its anchor, its windows are all first occurrences and it is dropped too.

Only distinct segments that share an anchor remain. A hash collision just passes more text on to the sort.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    lit,
    octet_length,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

from quarterbook.llm.batches import slice_by_bytes, get_byte_buffers
from quarterbook.llm.corpus import (
    join_by_size,
    deduplicate_by_key,
    pack_rows,
    scratch,
    store,
    unpack_rows,
    text_or_empty,
)
from quarterbook.llm.suffix_ranks import rank_by_key, find_duplicate_positions
from quarterbook.operators.ranking import add_global_rank

MIN_BYTES = 100

# Anchor lengths as fractions of the window length, one per prefilter pass. Short anchors produce few segments,
# which suits the full corpus; long anchors produce short segments, which leave little text to rank.
ANCHOR_SHARES = (0.5, 0.93)

# Long texts are split into overlapping chunks of this many windows to bound the size of rows and groups.
STRETCH_WINDOWS = 1 << 16

# Hashing makes about a dozen passes over the data, so use batches that fit in the CPU cache.
_HASH_BYTES = 1 << 15
_MIX = np.uint64(0x9E3779B97F4A7C15)


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    anchor_fractions: tuple[float, ...] = ANCHOR_SHARES,
) -> DataFrame:
    """Add the byte ranges ``removed`` from each row's UTF-8 text, and the remaining bytes as ``kept``.

    A byte is removed if it lies in a window of ``min_bytes`` that also occurs earlier, either in a document with a
    smaller id or in the same document. Windows are compared on the original input and never span documents.
    ``removed`` holds sorted, maximal ranges as ``start`` and exclusive ``end``; a range may split a character.

    Null, empty and short texts are unchanged. Rows with the same id and text count as one document and get the same
    result. ``anchor_fractions`` only affects performance; if it is empty, every byte is ranked.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    with scratch(docs.sparkSession) as persist:
        texts = pack_rows(docs.select("doc_id", "text"))
        sizes = store(
            texts.select("key", octet_length(text_or_empty("row.text")).alias("size"))
        )
        doc_offsets = _assign_byte_offsets(sizes, min_bytes)
        chunks = _split_into_chunks(
            join_by_size(deduplicate_by_key(texts, sizes), doc_offsets, "key", "inner"),
            min_bytes,
        )

        duplicates_per_pass = []
        for fraction in anchor_fractions:
            duplicate_segments, chunks = _prefilter_duplicates(
                chunks, min_bytes, max(1, min(min_bytes, round(fraction * min_bytes)))
            )
            duplicates_per_pass.append(duplicate_segments)
        duplicates = find_duplicate_positions(chunks, min_bytes).withColumn(
            "windows", lit(1)
        )
        for duplicate_segments in duplicates_per_pass:
            duplicates = duplicates.unionByName(duplicate_segments)
        removed = persist(_compute_removed_ranges(duplicates, doc_offsets, min_bytes))

    joined = join_by_size(pack_rows(docs), removed, "key").withColumn(
        "removed", coalesce("removed", array())
    )
    remaining_bytes = _remove_byte_ranges(
        text_or_empty("row.text").cast("binary"), col("removed")
    )
    return unpack_rows(joined, {"removed": col("removed"), "kept": remaining_bytes})


def _assign_byte_offsets(sizes: DataFrame, window_bytes: int) -> DataFrame:
    """Return the global offsets of the first byte (``origin``) and ``last`` window of each document with a window."""
    chunk_counts = (
        sizes.filter(f"size >= {window_bytes}")
        .distinct()
        .selectExpr(
            "key",
            "size",
            f"(size - {window_bytes}) DIV {STRETCH_WINDOWS} + 1 AS stretches",
        )
    )
    ranked = add_global_rank(
        chunk_counts, ["key.no_id", "key.doc_id", "key.text_hash"], running="stretches"
    ).rows
    origin = f"(bigint(running_total) - stretches) * {STRETCH_WINDOWS} AS origin"
    return store(
        ranked.selectExpr("key", origin, f"origin + size - {window_bytes} AS last")
    )


def _split_into_chunks(docs_with_offsets: DataFrame, window_bytes: int) -> DataFrame:
    exploded = docs_with_offsets.selectExpr(
        "origin",
        "binary(row.text) AS whole",
        f"explode(sequence(origin, last, {STRETCH_WINDOWS})) AS stretch",
    )
    return exploded.selectExpr(
        "stretch",
        f"substring(whole, stretch - origin + 1, {STRETCH_WINDOWS + window_bytes - 1}) AS bytes",
    )


def _prefilter_duplicates(
    chunks: DataFrame, window_bytes: int, anchor_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the duplicate segments, as ``position`` and ``windows``, and the chunks that still need ranking."""
    spark = chunks.sparkSession
    with scratch(spark) as persist:
        candidates = _trim_chunks_to_segments(
            chunks,
            rank_by_key(
                _build_segments(chunks, window_bytes, anchor_bytes), ["anchor"]
            ),
            window_bytes,
        )
        candidates = persist(candidates)
    segments = _build_segments(
        candidates, window_bytes, anchor_bytes, with_bytes=True
    ).withColumn("sorted_anchor", col("anchor"))
    ranked = rank_by_key(segments, ["sorted_anchor", "bytes"], keep_unique=True)
    duplicates = ranked.filter("NOT first").selectExpr(
        "stretch + offset AS position", "windows"
    )
    with scratch(spark) as persist:
        unresolved = rank_by_key(
            ranked.filter("first").drop("rank", "first"), ["anchor"]
        )
        return duplicates, persist(
            _trim_chunks_to_segments(candidates, unresolved, window_bytes)
        )


def _build_segments(
    chunks: DataFrame, window_bytes: int, anchor_bytes: int, with_bytes: bool = False
) -> DataFrame:
    """Return each segment's ``anchor``, ``stretch``, ``offset``, number of ``windows`` and, optionally, ``bytes``."""

    def segment_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (batch[part] for part in slice_by_bytes(batch["bytes"])):
                yield pa.concat_batches(
                    [
                        segment_batch(rows[part])
                        for part in slice_by_bytes(rows["bytes"], _HASH_BYTES)
                    ]
                )

    def segment_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        data, bounds = get_byte_buffers(rows["bytes"])
        starts, window_counts, anchors = _find_segments(
            data, bounds, window_bytes, anchor_bytes
        )
        row_indices = np.searchsorted(bounds, starts, "right") - 1
        columns = {
            "anchor": anchors.view(np.int64),
            "stretch": rows["stretch"].to_numpy()[row_indices],
            "offset": (starts - bounds[row_indices]).astype(np.int32),
            "windows": window_counts.astype(np.int32),
        }
        if with_bytes:
            text = data.tobytes()
            ends = starts + window_counts + window_bytes - 1
            columns["bytes"] = pa.array(
                [text[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()
            )
        return pa.record_batch(columns)

    schema = "anchor long, stretch long, offset int, windows int"
    return chunks.mapInArrow(
        segment_partition, f"{schema}, bytes binary" if with_bytes else schema
    )


def _find_segments(
    data: np.ndarray, bounds: np.ndarray, window_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, window count and anchor of each segment in a buffer of concatenated texts.

    A segment ends as soon as its anchor slides out of the window. Its windows therefore contain the anchor at
    different offsets, so they are all distinct, even in periodic text.
    """
    hashes = data.astype(np.uint64)
    for step in _doubling_steps(anchor_bytes):
        mixed = hashes[:-step] * _MIX
        mixed ^= mixed >> np.uint64(29)
        mixed += hashes[step:]
        hashes = mixed
    hashes *= _MIX
    anchors = hashes
    for step in _doubling_steps(window_bytes - anchor_bytes + 1):
        anchors = np.minimum(anchors[:-step], anchors[step:])

    is_boundary = np.ones(len(anchors) + 1, bool)
    is_boundary[1:-1] = (anchors[1:] != anchors[:-1]) | (
        hashes[: len(anchors) - 1] == anchors[:-1]
    )
    start_limits = bounds[1:] - window_bytes + 1
    is_boundary[bounds[:-1]] = is_boundary[start_limits] = True
    boundaries = np.flatnonzero(is_boundary)
    in_bounds = (
        boundaries[:-1]
        < start_limits[np.searchsorted(bounds, boundaries[:-1], "right") - 1]
    )
    starts = boundaries[:-1][in_bounds]
    return starts, np.diff(boundaries)[in_bounds], anchors[starts]


def _doubling_steps(length: int) -> Iterator[int]:
    """Yield the offsets at which to combine spans to grow them from one element to ``length`` by doubling."""
    span_length = 1
    while span_length < length:
        yield min(span_length, length - span_length)
        span_length *= 2


def _trim_chunks_to_segments(
    chunks: DataFrame, segments: DataFrame, window_bytes: int
) -> DataFrame:
    """Return the parts of ``chunks`` that contain the windows of ``segments``, as new chunks."""
    segment_ranges = segments.groupBy("stretch").agg(
        _collect_ranges(col("offset"), col("offset") + col("windows"))
    )
    merged_ranges = store(segment_ranges.withColumn("ranges", _merge_ranges("ranges")))
    parts = join_by_size(chunks, merged_ranges, "stretch", "inner").select(
        "stretch", "bytes", inline("ranges")
    )
    return parts.selectExpr(
        "stretch + start AS stretch",
        f"substring(bytes, start + 1, `end` - start + {window_bytes - 1}) AS bytes",
    )


def _compute_removed_ranges(
    duplicates: DataFrame, doc_offsets: DataFrame, window_bytes: int
) -> DataFrame:
    """Return the ``removed`` ranges covered by duplicate windows per document ``key``, merging per chunk first."""
    position = col("position")
    chunk_start = (position - position % STRETCH_WINDOWS).alias("stretch")
    chunk_ranges = duplicates.groupBy(chunk_start).agg(
        _collect_ranges(position, position + col("windows") + window_bytes - 1)
    )
    doc_chunks = doc_offsets.selectExpr(
        "key",
        "origin",
        f"explode(sequence(origin, last, {STRETCH_WINDOWS})) AS stretch",
    )
    doc_ranges = chunk_ranges.select("stretch", inline(_merge_ranges("ranges"))).join(
        doc_chunks, "stretch"
    )
    start, end = ((col(name) - col("origin")).cast("int") for name in ("start", "end"))
    return (
        doc_ranges.groupBy("key")
        .agg(_collect_ranges(start, end))
        .select("key", _merge_ranges("ranges").alias("removed"))
    )


def _collect_ranges(start: Column, end: Column) -> Column:
    return sort_array(
        collect_list(struct(start.alias("start"), end.alias("end")))
    ).alias("ranges")


def _merge_ranges(ranges: str) -> Column:
    """Merge adjacent or overlapping ranges. They must be sorted, and none may be nested in another."""
    return expr(
        f"""zip_with(
            filter({ranges}, (own, i) -> coalesce(own.start > get({ranges}, i - 1).end, true)),
            filter({ranges}, (own, i) -> coalesce(own.end < get({ranges}, i + 1).start, true)),
            (opening, closing) -> named_struct('start', opening.start, 'end', closing.end))"""
    )


def _remove_byte_ranges(data: Column, removed: Column) -> Column:
    """Return the bytes outside the sorted ranges. Parts are concatenated as strings, which Spark does not decode."""
    starts = array_prepend(removed["end"], 0)
    ends = array_append(removed["start"], F.length(data))

    def concat_parts(text_bytes: Column) -> Column:
        parts = zip_with(
            starts,
            ends,
            lambda start, end: substring(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )
        return array_join(parts, "").cast("binary")

    return transform(array(data), concat_parts)[0]
