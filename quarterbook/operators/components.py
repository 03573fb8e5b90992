"""Connected components of an undirected graph.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). The number of iterations grows logarithmically with path length,
and a node's adjacency list is never collected.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from quarterbook.operators.lookup import lookup
from quarterbook.storage.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given a two-column edge list, map each ``node`` to the smallest node in its component as ``root``.

    The roots themselves are omitted from the output.
    """
    edges = edges.toDF("node", "root").filter(col("node") != col("root"))
    while True:
        edges = materialize(
            edges.distinct().mapInArrow(_contract_batches, edges.schema)
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees.filter("points AND edges > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its smaller endpoint to that endpoint's smallest parent, if it has one."""
    min_parents = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    joined = lookup(edges, min_parents, ["root"])
    return joined.select("node", coalesce("smallest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    min_parents = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    joined = lookup(edges, min_parents, ["node"], "inner")
    return joined.selectExpr(
        "IF(root = smallest, node, root) AS node", "smallest AS root"
    )


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each batch's edges into stars with a local union-find, reducing the number of global iterations."""
    for batch in batches:
        parent = {}
        for edge in zip(batch["node"].to_pylist(), batch["root"].to_pylist()):
            smaller, larger = sorted(_find_root(parent, endpoint) for endpoint in edge)
            if smaller != larger:
                parent[larger] = smaller
        nodes = list(parent)
        yield pa.record_batch(
            [nodes, [_find_root(parent, node) for node in nodes]], schema=batch.schema
        )


def _find_root(parent: dict, node: str) -> str:
    while node in parent:
        parent[node] = parent.get(parent[node], parent[node])
        node = parent[node]
    return node
