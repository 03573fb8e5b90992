"""Distributed exchange clustering of words into classes (Kneser and Ney, 1993; Uszkoreit and Brants, 2008).

The objective is the corpus likelihood under a class bigram model. Bigram counts stay distributed, sharded by word,
and the number of shards grows with the vocabulary and corpus size. In each sweep, half of the shards iterate over
their words and reassign each to the class with the largest likelihood gain; the assignments are then merged and the
class bigrams recounted. The only per-word data sent to tasks is the class assignment, one byte per word.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quarterbook.llm.batches import slice_by_offsets

SWEEPS = 8

# Minimum number of shards updated per sweep. More are used if the average shard would exceed either size limit.
SHARDS = 16
UNITS_PER_SHARD = 20_000
TOKENS_PER_SHARD = 500_000

PIECES = "shard long, pairs binary"

# Rare units are reassigned in batches, capped at both this fraction of all bigrams and this absolute bigram count.
_TURN_SHARE = 0.001
_TURN_BIGRAMS = 50_000

_PAIRS_AT_ONCE = 1_000_000


class Layout(NamedTuple):
    """The sharding scheme for bigrams. Each is stored under both its units, with a key of (unit, side, other unit)."""

    units: int
    shards: int

    @classmethod
    def fitting(cls, n_units: int, n_tokens: int) -> "Layout":
        """Create a layout sized for the given numbers of units and tokens."""
        return cls(
            n_units,
            max(
                2 * SHARDS,
                n_units // UNITS_PER_SHARD + 1,
                n_tokens // TOKENS_PER_SHARD + 1,
            ),
        )

    def pieces(self, left_units: np.ndarray, right_units: np.ndarray) -> pa.RecordBatch:
        """Return partial bigram counts in the ``PIECES`` schema, with one row per non-empty shard."""
        shard_stride = (self.units // self.shards + 1) * 2 * self.units
        keys_by_side = [
            unit_ids % self.shards * shard_stride
            + (unit_ids // self.shards * 2 + side) * self.units
            + neighbour_ids
            for side, (unit_ids, neighbour_ids) in enumerate(
                [(left_units, right_units), (right_units, left_units)]
            )
        ]
        keys, totals = np.unique(np.concatenate(keys_by_side), return_counts=True)
        shard_starts = _find_run_starts(keys // shard_stride)
        pairs = map(
            _compress_counts,
            np.split(keys % shard_stride, shard_starts[1:]),
            np.split(totals, shard_starts[1:]),
        )
        return pa.record_batch(
            {
                "shard": keys[shard_starts] // shard_stride,
                "pairs": pa.array(pairs, pa.binary()),
            }
        )

    def read(
        self, shard: int, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Decode each key of a shard into its unit, whether that unit is first in the bigram, and the other unit."""
        rows, neighbour_ids = np.divmod(keys, self.units)
        return (rows >> 1) * self.shards + shard, rows & 1 == 0, neighbour_ids


class Clustering(NamedTuple):
    """The class assignment of each unit, and the class bigram counts, indexed as ``bigrams[previous, next]``."""

    classes: np.ndarray
    bigrams: np.ndarray

    def log_likelihood(self) -> float:
        """Return the corpus log-likelihood, up to a constant that does not depend on the class assignments."""
        marginal_terms = _x_log_x(self.bigrams.sum(axis=0)) + _x_log_x(
            self.bigrams.sum(axis=1)
        )
        return float(_x_log_x(self.bigrams).sum() - marginal_terms.sum())


def cluster_units(
    shards: DataFrame, layout: Layout, classes: int, sweeps: int = SWEEPS
) -> Clustering:
    """Cluster units from the materialized output of ``merge_partial_counts`` and return the best clustering found.

    The last unit represents the text boundary and is the only member of an extra, final class.
    """
    initial_classes = np.append(np.arange(layout.units - 1) % classes, classes).astype(
        np.min_scalar_type(classes)
    )
    best = current = Clustering(
        initial_classes, _count_class_bigrams(shards, layout, initial_classes)
    )
    for sweep in range(sweeps):
        updated_classes = _run_sweep(shards, layout, current, sweep)
        current = Clustering(
            updated_classes, _count_class_bigrams(shards, layout, updated_classes)
        )
        best = max(best, current, key=Clustering.log_likelihood)
    return best


def merge_partial_counts(pieces: DataFrame) -> DataFrame:
    """Merge partial counts (``PIECES``) into one row per shard, holding the total for each of its distinct bigrams."""

    def merge_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partials, n_pending = [], 0
        for batch in batches:
            shard = batch["shard"][0].as_py()
            for pairs in batch["pairs"]:
                partials.append(_decompress_counts(pairs.as_py()))
                n_pending += len(partials[-1][0])
                if n_pending > max(_PAIRS_AT_ONCE, len(partials[0][0])):
                    partials, n_pending = [_sum_by_key(partials)], 0
        yield pa.record_batch(
            {"shard": [shard], "pairs": [_compress_counts(*_sum_by_key(partials))]}
        )

    return pieces.groupBy("shard").applyInArrow(merge_shard, PIECES)


def find_best_class(
    bigrams: np.ndarray,
    following: np.ndarray,
    preceding: np.ndarray,
    self_counts: np.ndarray,
) -> np.ndarray:
    """Return the class with the largest likelihood gain for a unit whose counts have been removed from ``bigrams``.

    ``following`` and ``preceding`` are its neighbour counts by class, and ``self_counts`` is how often it follows
    itself. If each argument has one row per unit, the result has one class per unit.
    """
    row_totals = bigrams.sum(axis=1) + preceding
    column_totals = bigrams.sum(axis=0) + following
    diagonal = bigrams.diagonal()
    self_counts = np.expand_dims(self_counts, -1)
    gains = _compute_row_gains(bigrams, following) + _compute_row_gains(
        bigrams.T, preceding
    )
    # Correct the diagonal cell, which the row and column gains each updated independently.
    gains += _x_log_x(diagonal + following + preceding + self_counts) + _x_log_x(
        diagonal
    )
    gains -= _x_log_x(diagonal + following) + _x_log_x(diagonal + preceding)
    gains -= _x_log_x(
        row_totals + following.sum(axis=-1, keepdims=True) + self_counts
    ) - _x_log_x(row_totals)
    gains -= _x_log_x(
        column_totals + preceding.sum(axis=-1, keepdims=True) + self_counts
    ) - _x_log_x(column_totals)
    return np.argmax(gains[..., :-1], axis=-1)


def _compute_row_gains(bigrams: np.ndarray, added_counts: np.ndarray) -> np.ndarray:
    """Compute the gain from adding each row of ``added_counts`` to each row of ``bigrams``.

    Most counts are small and so repeat often; each distinct (count, column) pair is evaluated only once.
    """
    n_classes = len(bigrams)
    counts = added_counts.reshape(-1, n_classes)
    units, columns = np.nonzero(counts)
    unique_keys, inverse = np.unique(
        counts[units, columns].astype(np.int64) * n_classes + columns,
        return_inverse=True,
    )
    cells = bigrams[:, unique_keys % n_classes]
    gains_by_key = _x_log_x(cells + unique_keys // n_classes) - _x_log_x(cells)
    gains = np.zeros(counts.shape)
    starts = _find_run_starts(units)
    gains[units[starts]] = np.add.reduceat(
        gains_by_key.take(inverse, axis=1), starts, axis=1
    ).T
    return gains.reshape(added_counts.shape)


def _compress_counts(keys: np.ndarray, totals: np.ndarray) -> bytes:
    """Compress sorted keys and their totals to a few bytes per pair, using delta-encoded keys and byte shuffling."""
    values = np.concatenate([np.diff(keys, prepend=0), totals], dtype=np.int64)
    return zstandard.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _decompress_counts(pairs: bytes) -> tuple[np.ndarray, np.ndarray]:
    byte_planes = np.frombuffer(zstandard.decompress(pairs), np.uint8).reshape(8, -1)
    deltas, totals = np.stack(list(byte_planes), axis=1).view(np.int64).reshape(2, -1)
    return np.cumsum(deltas), totals


def _sum_by_key(
    partials: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, totals = map(np.concatenate, zip(*partials))
    order = np.argsort(keys)
    starts = _find_run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(totals[order], starts)


def _find_run_starts(ascending: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(ascending, prepend=-1))


def _map_shards(
    shards: DataFrame, layout: Layout, func: Callable[..., np.ndarray]
) -> DataFrame:
    """Apply ``func`` to each shard's ID, decoded keys and totals, returning the ``shard`` and its ``result`` as bytes."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, pairs in zip(batch["shard"].to_pylist(), batch["pairs"]):
                keys, totals = _decompress_counts(pairs.as_py())
                result = func(shard, *layout.read(shard, keys), totals)
                yield pa.record_batch({"shard": [shard], "result": [result.tobytes()]})

    return shards.mapInArrow(process_partition, "shard long, result binary")


def _build_count_matrix(
    rows: np.ndarray, columns: np.ndarray, totals: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    return np.bincount(
        rows.astype(np.int64) * shape[1] + columns, totals, shape[0] * shape[1]
    ).reshape(shape)


def _count_class_bigrams(
    shards: DataFrame, layout: Layout, classes: np.ndarray
) -> np.ndarray:
    shape = (int(classes[-1]) + 1,) * 2

    def count_shard(
        _: int,
        unit_ids: np.ndarray,
        first: np.ndarray,
        neighbour_ids: np.ndarray,
        total: np.ndarray,
    ) -> np.ndarray:
        return _build_count_matrix(
            classes[unit_ids], classes[neighbour_ids], total * first, shape
        )

    shard_counts = _map_shards(shards, layout, count_shard).collect()
    return sum(
        (np.frombuffer(row.result).reshape(shape) for row in shard_counts),
        np.zeros(shape),
    )


def _run_sweep(
    shards: DataFrame, layout: Layout, start: Clustering, sweep_index: int
) -> np.ndarray:
    """Reassign the units in half of the shards and return the updated classes. Sweeps alternate between the halves."""

    def reassign_shard(
        shard: int,
        unit_ids: np.ndarray,
        first: np.ndarray,
        neighbour_ids: np.ndarray,
        total: np.ndarray,
    ) -> np.ndarray:
        state = Clustering(start.classes.copy(), start.bigrams.copy())
        movable_end = np.searchsorted(unit_ids, layout.units - 1)
        offsets = np.append(_find_run_starts(unit_ids[:movable_end]), movable_end)
        max_batch_bigrams = min(int(_TURN_SHARE * start.bigrams.sum()), _TURN_BIGRAMS)
        for unit_batch in slice_by_offsets(
            np.append(0, np.cumsum(total))[offsets], max_batch_bigrams
        ):
            key_slice = slice(offsets[unit_batch.start], offsets[unit_batch.stop])
            _reassign_units(
                state,
                unit_ids[key_slice],
                first[key_slice],
                neighbour_ids[key_slice],
                total[key_slice],
            )
        return state.classes[shard :: layout.shards]

    active_shards = shards.filter(
        (col("shard") >= layout.shards // 2) == bool(sweep_index % 2)
    )
    updated_classes = start.classes.copy()
    for shard, shard_classes in _map_shards(
        active_shards, layout, reassign_shard
    ).collect():
        updated_classes[shard :: layout.shards] = np.frombuffer(
            shard_classes, updated_classes.dtype
        )
    return updated_classes


def _reassign_units(
    state: Clustering,
    unit_ids: np.ndarray,
    first: np.ndarray,
    neighbour_ids: np.ndarray,
    total: np.ndarray,
) -> None:
    """Remove the given units and their bigrams from ``state``, then assign each to its best class, in place."""
    classes, bigrams = state
    starts = _find_run_starts(unit_ids)
    unique_units = unit_ids[starts]
    rows = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(unit_ids)))
    # A bigram between two units in this batch is stored under both, so avoid counting it twice.
    outgoing = total * first
    incoming = total * (~first & ~np.isin(neighbour_ids, unique_units, kind="table"))

    def count_batch_bigrams() -> np.ndarray:
        unit_classes = classes[unit_ids]
        neighbour_classes = classes[neighbour_ids]
        return _build_count_matrix(
            unit_classes, neighbour_classes, outgoing, bigrams.shape
        ) + _build_count_matrix(
            neighbour_classes, unit_classes, incoming, bigrams.shape
        )

    neighbour_counts = _build_count_matrix(
        2 * rows + first,
        classes[neighbour_ids],
        total * (unit_ids != neighbour_ids),
        (2 * len(unique_units), len(bigrams)),
    )
    bigrams -= count_batch_bigrams()
    classes[unique_units] = find_best_class(
        bigrams,
        neighbour_counts[1::2],
        neighbour_counts[::2],
        np.bincount(rows, outgoing * (unit_ids == neighbour_ids)),
    )
    bigrams += count_batch_bigrams()


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
