"""Exact edit-distance similarity join that avoids a cross join.

If a string is split into ``k + 1`` segments, ``k`` edits leave at least one segment unchanged and near its
original position (Li et al., "Pass-Join", 2011), so only strings that share a segment need to be compared.
Company names produce skewed buckets, though: a third of them may end in the same legal form. Similar strings
stay similar when their shared segment is removed from both, so oversized buckets are recursively split on
the remaining characters until every bucket is small. No matching pair is lost.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, levenshtein

from quarterbook.operators.lookup import lookup
from quarterbook.storage.workspace import materialize

# A bucket is split again if its candidate pairs exceed either the per-string limit or the total limit.
PAIRS_PER_TEXT = 64
MAX_BUCKET_PAIRS = 1_000_000


def edit_distance_join(
    probe_df: DataFrame,
    target_df: DataFrame,
    max_distance: int,
    max_bucket_pairs: int = MAX_BUCKET_PAIRS,
) -> DataFrame:
    """Return the distinct ``probe`` and ``target`` pairs within ``max_distance`` edits, with their ``distance``.

    Each input must have a single string column. Distances are Levenshtein distances in code points.
    """
    entries_df = (
        _build_bucket_entries(probe_df, is_probe=True)
        .unionByName(_build_bucket_entries(target_df, is_probe=False))
        .distinct()
    )
    match_dfs = []
    while True:
        # Spark's size estimate ignores the row fan-out from splitting; materializing gives it the actual size.
        entries_df = materialize(_split_by_segments(entries_df, max_distance))
        entries_df = materialize(
            _flag_oversized_buckets(entries_df, max_distance, max_bucket_pairs)
        )
        match_dfs.append(
            _compare_within_buckets(entries_df.filter("NOT crowded"), max_distance)
        )
        entries_df = entries_df.filter("crowded")
        if entries_df.isEmpty():
            return reduce(DataFrame.unionByName, match_dfs).distinct()


def _build_bucket_entries(text_df: DataFrame, is_probe: bool) -> DataFrame:
    non_null_df = text_df.toDF("text").dropna()
    return non_null_df.selectExpr(
        "text", "text AS rest", "0L AS bucket", f"{is_probe} AS is_probe"
    )


def _split_by_segments(entries_df: DataFrame, max_distance: int) -> DataFrame:
    """Explode each entry into one sub-bucket per candidate segment, removing that segment from ``rest``.

    A target emits its own segments. A probe emits a segment for every length a matching target can have
    and every shift that edits before the segment can cause.
    """
    segments = range(max_distance + 1)
    offsets = range(-max_distance, max_distance + 1)
    target_splits = [(segment, 0, 0) for segment in segments]
    probe_splits = [
        (segment, length_diff, shift)
        for segment in segments
        for length_diff in offsets
        for shift in offsets
        if abs(shift) <= segment and abs(length_diff - shift) <= max_distance - segment
    ]
    splits_sql = f"inline(IF(is_probe, {_struct_array(probe_splits)}, {_struct_array(target_splits)}))"
    segments_df = entries_df.selectExpr(
        "*", f"{splits_sql} AS (segment, longer_by, shift)"
    ).selectExpr(
        "*",
        "length(rest) - longer_by AS size",
        f"CAST(size * segment DIV {max_distance + 1} + shift AS int) AS start",
        f"CAST(size * (segment + 1) DIV {max_distance + 1} + shift AS int) AS stop",
    )
    return segments_df.filter(
        "size >= 0 AND start >= 0 AND stop <= length(rest)"
    ).selectExpr(
        "text",
        "concat(left(rest, start), substr(rest, stop + 1)) AS rest",
        "xxhash64(bucket, size, segment, substr(rest, start + 1, stop - start)) AS bucket",
        "is_probe",
    )


def _struct_array(tuples: list[tuple[int, ...]]) -> str:
    return f"array({', '.join(f'struct{values}' for values in tuples)})"


def _flag_oversized_buckets(
    entries_df: DataFrame, max_distance: int, max_bucket_pairs: int
) -> DataFrame:
    """Keep buckets that contain both probes and targets, and flag oversized ones as ``crowded``.

    A bucket is not split further once its targets have at most ``max_distance`` characters left. They differ
    only in those characters, so the alphabet size bounds their count and there is nothing left to split on.
    """
    bucket_stats_df = entries_df.groupBy("bucket").agg(
        expr("count_if(is_probe) AS probes"),
        expr("count_if(NOT is_probe) AS targets"),
        expr("max(length(rest)) FILTER (WHERE NOT is_probe) AS remaining"),
    )
    pair_limit_sql = f"least({PAIRS_PER_TEXT} * (probes + targets), {max_bucket_pairs})"
    candidate_buckets_df = bucket_stats_df.filter(
        "probes > 0 AND targets > 0"
    ).selectExpr(
        "bucket",
        f"double(probes) * targets > {pair_limit_sql} AND remaining > {max_distance} AS crowded",
    )
    return lookup(entries_df, candidate_buckets_df, ["bucket"], "inner").distinct()


def _compare_within_buckets(entries_df: DataFrame, max_distance: int) -> DataFrame:
    probe_df = entries_df.filter("is_probe").selectExpr("bucket", "text AS probe")
    target_df = entries_df.filter("NOT is_probe").selectExpr("bucket", "text AS target")
    distance = levenshtein("probe", "target", max_distance).alias("distance")
    return (
        probe_df.join(target_df, "bucket")
        .select("probe", "target", distance)
        .filter("distance >= 0")
    )
