"""Near-duplicate detection using SimHash and a meet-in-the-middle search.

Two fingerprints within a given Hamming radius share a bit-flipped variant within half that radius of both. Each
distinct fingerprint therefore emits its Hamming ball of variants, the variants are shuffled, and colliding
fingerprints are verified and linked. A variant can only be emitted by fingerprints within its own Hamming ball,
so no variant becomes a hot key regardless of how many documents are similar.
"""

import math
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from quarterbook.llm.batches import map_texts
from quarterbook.llm.corpus import (
    join_skewed,
    document_key,
    filter_kept_documents,
    scratch,
    store,
)
from quarterbook.operators.components import connected_components
from quarterbook.operators.sizing import get_shuffle_partitions

FINGERPRINT_BITS = 64
SEED = 42
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3

# Target number of variants in each task's hash table; determines the number of shuffle partitions.
VARIANTS_PER_TASK = 1_000_000

_SHINGLE_BATCH_SIZE = 65_535


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the text's SimHash as a signed long: the bits set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lowercased and repeated shingles are all counted. A text shorter than one shingle is treated
    as a single shingle, and a text without words has a fingerprint of zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    return map_texts(fingerprint_batch, "long")


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_HAMMING_DISTANCE
) -> DataFrame:
    """Return verified ``(low, high)`` edges that transitively connect all fingerprints within ``max_distance`` bits.

    Fingerprints that share a variant are not compared pairwise. Each is paired with the hub: the smallest
    fingerprint within half the radius of that variant, which is guaranteed to be close enough to all of them.

    For an odd radius, one side must flip one extra bit. More than half of the differing bits are set in one of the
    two fingerprints, so this outer shell only needs masks that clear bits, which prunes three quarters of it.
    """
    if max_distance < 0:
        raise ValueError("max_distance must not be negative")
    distinct_df = store(fingerprints.select("fingerprint").distinct())
    half_radius = max_distance // 2
    ball_masks = [
        mask
        for num_bits in range(half_radius + 1)
        for mask in _generate_bit_masks(num_bits)
    ]
    shell_masks = _generate_bit_masks(half_radius + 1) if max_distance % 2 else []

    spark = fingerprints.sparkSession
    min_partitions = math.ceil(
        distinct_df.count() * len(ball_masks) / VARIANTS_PER_TASK
    )
    # Fingerprints are tiny but explode into many variants, so the scan's partitioning would leave most cores idle.
    distinct_df = distinct_df.repartition(
        max(min_partitions, spark.sparkContext.defaultParallelism), "fingerprint"
    )

    def generate_variants(masks: list[int]) -> DataFrame:
        exploded_df = distinct_df.selectExpr(
            "fingerprint", f"explode(array({','.join(f'{m}L' for m in masks)})) AS mask"
        )
        pruned_df = exploded_df.filter(
            f"bit_count(mask) <= {half_radius} OR (fingerprint & mask) = mask"
        )
        variants_df = pruned_df.selectExpr(
            "fingerprint", "fingerprint ^ mask AS variant"
        )
        return variants_df.repartition(
            max(min_partitions, get_shuffle_partitions(spark)), "variant"
        )

    hubs = (
        generate_variants(ball_masks)
        .groupBy("variant")
        .agg(F.min("fingerprint").alias("hub"))
    )
    collisions = (
        generate_variants(ball_masks + shell_masks)
        .join(hubs.hint("shuffle_hash"), "variant")
        .filter("fingerprint != hub")
    )
    candidate_pairs = collisions.selectExpr(
        "least(fingerprint, hub) AS low", "greatest(fingerprint, hub) AS high"
    ).distinct()
    return candidate_pairs.filter(f"bit_count(low ^ high) <= {max_distance}")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return ``key``, ``doc_id``, ``fingerprint``, ``component_id``, ``group_size`` and ``kept`` for each row.

    Each group is a connected component of linked fingerprints. ``component_id`` is its smallest ID (null only if
    all its IDs are null), and that document is marked ``kept``. Texts without words share the fingerprint zero and
    are linked like any other text. Duplicate rows are all counted and get identical results.
    """
    fingerprints = store(
        docs.select(document_key(), fingerprint(shingle_words).alias("fingerprint"))
    )
    with scratch(docs.sparkSession) as retain:
        components = retain(
            connected_components(store(link_fingerprints(fingerprints, max_distance)))
        )
    clustered_df = join_skewed(
        fingerprints, components.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    clustered_df = clustered_df.withColumn("root", coalesce("root", "fingerprint"))
    groups = clustered_df.groupBy("root").agg(
        F.min("key").alias("first"), count("*").alias("members")
    )
    canonical_key = coalesce("first", "key")
    return join_skewed(
        clustered_df, store(groups.filter("members > 1")), "root"
    ).select(
        "key",
        "key.doc_id",
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        coalesce("members", lit(1)).alias("group_size"),
        (col("key") == canonical_key).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest ID, with all columns unchanged."""
    return filter_kept_documents(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _generate_bit_masks(num_bits: int) -> list[int]:
    """Return all signed longs with exactly ``num_bits`` bits set."""
    unsigned_masks = (
        sum(1 << bit for bit in bits)
        for bits in combinations(range(FINGERPRINT_BITS), num_bits)
    )
    return np.fromiter(unsigned_masks, np.uint64).view(np.int64).tolist()
