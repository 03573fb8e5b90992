"""Multi-source shortest path lengths in a directed graph."""

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode

from quarterbook.storage.workspace import materialize


def compute_shortest_depths(nodes_df: DataFrame) -> DataFrame:
    """Set each node's ``depth`` to the minimum number of edges from any start node.

    ``nodes_df`` has one row per ``node``, with its adjacency list in ``targets`` and an integer ``depth`` that
    is 0 for start nodes and null otherwise. Other columns pass through. Unreachable nodes keep a null depth.

    Nodes are sorted by name, which co-locates the pages of a folder. Each iteration traverses all edges within
    an Arrow batch, then relaxes cross-batch edges with a join. The number of iterations therefore depends on
    how often a shortest path crosses batches, not on its length.
    """
    while True:
        sorted_df = nodes_df.repartitionByRange("node").sortWithinPartitions("node")
        nodes_df = materialize(
            sorted_df.mapInArrow(_propagate_depths_in_batches, nodes_df.schema)
        )
        updates_df = _relax_edges(nodes_df)
        if updates_df.isEmpty():
            return nodes_df
        joined_df = nodes_df.join(updates_df, "node", "left")
        nodes_df = joined_df.withColumn("depth", coalesce("offer", "depth")).drop(
            "offer"
        )


def _relax_edges(nodes_df: DataFrame) -> DataFrame:
    """Return the nodes whose depth improves after one round of edge relaxation, with the new depth as ``offer``."""
    reached_df = nodes_df.filter(col("depth").isNotNull())
    candidates_df = reached_df.select(
        explode("targets").alias("node"), (col("depth") + 1).alias("offer")
    )
    min_depths_df = candidates_df.groupBy("node").agg(F.min("offer").alias("offer"))
    joined_df = min_depths_df.join(nodes_df.select("node", "depth"), "node")
    return joined_df.filter("depth IS NULL OR offer < depth").select("node", "offer")


def _propagate_depths_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        index_by_node = {
            node: index for index, node in enumerate(batch["node"].to_pylist())
        }
        targets, depths = batch["targets"].to_pylist(), batch["depth"].to_pylist()
        frontier = sorted(
            (depth, index) for index, depth in enumerate(depths) if depth is not None
        )
        while frontier:
            depth, source_index = heapq.heappop(frontier)
            for index in map(index_by_node.get, targets[source_index] or ()):
                if index is not None and (
                    depths[index] is None or depths[index] > depth + 1
                ):
                    depths[index] = depth + 1
                    heapq.heappush(frontier, (depth + 1, index))
        depth_field_index = batch.schema.get_field_index("depth")
        yield batch.set_column(
            depth_field_index, "depth", pa.array(depths, batch["depth"].type)
        )
