"""Connected components of a graph stored as a distributed edge list."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterhouse.llm import joins
from quarterhouse.llm.batches import Batches, map_in_arrow
from quarterhouse.sources.scratch import checkpoint

LINKS_PER_TASK = 1 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node id in its connected component.

    ``edges`` has the columns ``node`` and ``root``. Roots have no output row of their own. In each
    iteration, every task contracts its partition of the edges to stars, then pointer jumping
    redirects each edge to its root's root. The loop stops when only disjoint stars remain, after a
    number of iterations logarithmic in the length of the longest chain.
    """
    while True:
        oriented_edges = edges.selectExpr(
            "greatest(node, root) AS node", "least(node, root) AS root"
        )
        oriented_edges = checkpoint(oriented_edges)
        num_partitions = 1 + 2 * oriented_edges.count() // LINKS_PER_TASK
        # Range partitioning co-locates a node's edges, but splits them if too many for one task.
        partitioned = oriented_edges.repartitionByRange(
            num_partitions, "node", "root"
        ).coalesce(num_partitions)
        stars = checkpoint(
            map_in_arrow(partitioned, _contract_partition, "node long, root long")
        )
        if _are_disjoint_stars(stars):
            return stars
        parents = stars.groupBy("node").agg(F.min("root")).toDF("root", "parent")
        with_parents = joins.skew_safe_join(
            stars, parents, "root", spread_by="node", how="left"
        )
        edges = with_parents.select("node", F.coalesce("parent", "root").alias("root"))


def _are_disjoint_stars(stars: DataFrame) -> bool:
    """Return whether each node has exactly one root and no root has a parent."""
    endpoints = stars.selectExpr("stack(2, node, 0, root, 1) AS (id, is_root)")
    role_counts = endpoints.groupBy("id").agg(
        F.expr("sum(1 - is_root) + max(is_root) AS roles")
    )
    return not role_counts.filter("roles > 1").count()


def _contract_partition(batches: Batches) -> Batches:
    if not (input_batches := list(batches)):
        return
    edges = [column.to_numpy() for column in pa.concat_batches(input_batches).columns]
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parents = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
    non_roots = np.flatnonzero(parents != np.arange(len(nodes)))
    yield pa.record_batch({"node": nodes[non_roots], "root": nodes[parents[non_roots]]})
