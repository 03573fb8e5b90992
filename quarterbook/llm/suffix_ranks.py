"""Suffix ranking by distributed prefix doubling (Manber and Myers, 1993; discarding as in Dementiev et al., 2008).

Suffixes are first sorted and ranked by a short prefix. Each later pass pairs the rank at a position with the rank
at a fixed offset after it, then sorts and re-ranks the pairs, doubling the prefix length that a rank represents.
Unique suffixes are discarded, and iteration stops when none remain or the ranks cover the target length.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lead
from pyspark.sql.types import StructType

from quarterbook.llm.batches import to_numpy_mask
from quarterbook.llm.corpus import store

# The first pass compares at most this many bytes directly.
MAX_FIRST_BYTES = 32

# Number of ranks reserved for each sorted partition; each run of equal keys uses one.
_RUNS = 1 << 40


def find_duplicate_positions(chunks: DataFrame, length: int) -> DataFrame:
    """Return the ``position`` of every substring of ``length`` bytes that also occurs at an earlier position.

    ``chunks`` holds the ``bytes`` of each text chunk and the position of its first byte as ``stretch``. Substrings
    never span chunks.
    """
    prefix_lengths = [length]
    while prefix_lengths[0] > MAX_FIRST_BYTES:
        prefix_lengths.insert(0, -(-prefix_lengths[0] // 2))
    steps = [longer - shorter for shorter, longer in pairwise(prefix_lengths)]

    suffixes = chunks.selectExpr(
        "*",
        f"length(bytes) - {length - 1} AS starts",
        f"explode(sequence(0, length(bytes) - {prefix_lengths[0]})) AS offset",
    )
    prefixes = suffixes.filter(_required_offsets_sql(steps)).selectExpr(
        "stretch",
        "offset",
        "starts",
        f"substring(bytes, offset + 1, {prefix_lengths[0]}) AS prefix",
    )
    ranked = rank_by_key(prefixes, ["prefix"])
    while steps and not ranked.filter("NOT first").isEmpty():
        step = steps.pop(0)
        ranked = rank_by_key(
            _pair_ranks(ranked, step).filter(_required_offsets_sql(steps)),
            ["left_rank", "right_rank"],
        )
    return ranked.filter("NOT first").selectExpr("stretch + offset AS position")


def rank_by_key(
    rows: DataFrame, key: Sequence[str], keep_unique: bool = False
) -> DataFrame:
    """Sort rows by ``key`` and replace it with an order-preserving ``rank``.

    Rows with a unique key may be dropped unless ``keep_unique`` is set. Ties are ordered by ``stretch`` and
    ``offset``, and the earliest is flagged ``first``. Rows are range-partitioned by key and position, so a hot key
    is split across tasks. Each partition's first and last keys are collected to give such a key a single rank.
    """
    sort_cols = [*key, "stretch", "offset"]
    schema = StructType(
        [
            *rows.drop(*key).schema,
            *StructType.fromDDL("rank long, first boolean, edge string"),
        ]
    )
    sorted_rows = rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    ranked = store(
        sorted_rows.mapInArrow(
            lambda batches: _rank_partition(batches, key, keep_unique), schema
        )
    )

    rank_overrides: dict[int, int] = {}
    boundaries = sorted(
        ranked.filter("edge IS NOT NULL").select("rank", "edge").collect()
    )
    for (previous_rank, previous_key), (rank, current_key) in pairwise(boundaries):
        if current_key == previous_key and rank != previous_rank:
            rank_overrides[rank] = rank_overrides.get(previous_rank, previous_rank)
    if rank_overrides:
        base_ranks = range(0, boundaries[-1]["rank"] + 1, _RUNS)
        base_ranks_sql = ",".join(
            f"{rank_overrides.get(base_rank, base_rank)}L" for base_rank in base_ranks
        )
        rank = expr(
            f"IF(rank % {_RUNS} = 0, array({base_ranks_sql})[int(rank DIV {_RUNS})], rank)"
        )
        ranked = ranked.withColumns(
            {"rank": rank, "first": col("first") & (rank == col("rank"))}
        )
    return ranked.drop("edge")


def _required_offsets_sql(steps: Sequence[int]) -> str:
    """Build a SQL predicate for the offsets needed to rank the first ``starts`` offsets after the given steps."""
    shifts = {0}
    for step in steps:
        shifts |= {shift + step for shift in shifts}
    return " OR ".join(
        f"(offset >= {shift} AND offset < starts + {shift})" for shift in sorted(shifts)
    )


def _pair_ranks(ranked: DataFrame, step: int) -> DataFrame:
    """Pair each rank with the one ``step`` bytes later, dropping the pair if that one was discarded as unique."""
    window = Window.partitionBy("stretch", col("offset") % step).orderBy("offset")
    paired = ranked.select(
        *("stretch", "offset", "starts"),
        col("rank").alias("left_rank"),
        lead("rank").over(window).alias("right_rank"),
        lead("offset").over(window).alias("next_offset"),
    )
    return paired.filter(f"next_offset = offset + {step}").drop("next_offset")


def _rank_partition(
    batches: Iterator[pa.RecordBatch], key: Sequence[str], keep_unique: bool
) -> Iterator[pa.RecordBatch]:
    """Rank a sorted partition. Each batch's last row is buffered, since its uniqueness depends on the next row."""

    def build_batch(
        rows: pa.RecordBatch, ranks: np.ndarray, is_first: np.ndarray, at_boundary: bool
    ) -> pa.RecordBatch:
        boundary_key = repr(rows[:1].select(key).to_pylist()) if at_boundary else None
        boundary_keys = pa.concat_arrays(
            [
                pa.array([boundary_key], pa.string()),
                pa.nulls(len(rows) - 1, pa.string()),
            ]
        )
        payload = rows.drop_columns(key)
        return pa.record_batch(
            [*payload.columns, ranks, is_first, boundary_keys],
            [*payload.column_names, "rank", "first", "edge"],
        )

    buffered, at_start = [], True
    is_first, ranks = np.array([True]), np.array(
        [TaskContext.get().partitionId() * _RUNS]
    )
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        key_changed = np.any(
            [
                to_numpy_mask(pc.not_equal(rows[name][1:], rows[name][:-1]))
                for name in key
            ],
            axis=0,
        )
        is_first, ranks = np.append(is_first[-1], key_changed), np.cumsum(
            np.append(ranks[-1], key_changed)
        )
        buffered = [rows[-1:]]
        keep_mask = ~(is_first[:-1] & is_first[1:]) | keep_unique
        keep_mask[:1] |= at_start
        if keep_mask.any():
            yield build_batch(
                rows[:-1].filter(keep_mask),
                ranks[:-1][keep_mask],
                is_first[:-1][keep_mask],
                at_start,
            )
            at_start = False
    for last_row in buffered:
        yield build_batch(last_row, ranks[-1:], is_first[-1:], True)
