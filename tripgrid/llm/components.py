"""Connected components of a graph stored as an edge list."""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.llm.settings import EDGES_PER_TASK
from tripgrid.llm.tables import settle
from tripgrid.operators.spreading import skew_join

EDGE_SCHEMA = "node long, parent long"


def connected_components(links: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from a `node` to a smaller `parent`.

    Component roots have no output row. Each iteration contracts the edges of each bounded-size partition into stars,
    then replaces edge endpoints with their minimum parents, halving the paths that cross partitions. To handle skew,
    the centre of a large star is only used as the key of a partial aggregation or of a join that Spark can split.
    """
    links = settle(links.select("node", "parent"))
    while True:
        n_partitions = max(
            ceil(links.count() / EDGES_PER_TASK.get(links.sparkSession)), 1
        )
        partition_id = F.pmod(F.xxhash64("node", "parent"), F.lit(n_partitions))
        star_edges = settle(
            links.groupBy(partition_id.alias("part")).applyInArrow(
                _contract_to_stars, EDGE_SCHEMA
            )
        )
        if n_partitions == 1:
            return star_edges
        min_parents = star_edges.groupBy("node").agg(F.min("parent").alias("least"))
        relabelled = skew_join(
            skew_join(star_edges, min_parents, "node"),
            min_parents.toDF("parent", "grandparent"),
            "parent",
            "left",
        )
        is_min_parent = F.col("parent") == F.col("least")
        endpoints = F.when(is_min_parent, F.col("node")).otherwise(
            F.col("least")
        ), F.coalesce("grandparent", "parent")
        changed = ~is_min_parent | F.col("grandparent").isNotNull()
        relabelled = relabelled.groupBy(
            F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("parent")
        )
        relabelled = settle(relabelled.agg(F.bool_or(changed).alias("changed")))
        links = relabelled.where(F.col("node") != F.col("parent")).drop("changed")
        if relabelled.where("changed").isEmpty():
            return links


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each `left`/`right` pair and return the updated `roots` (each element's minimum set member)."""
    roots = roots.copy()
    while len(left):
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def build_star_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.Table:
    """Return an edge from each non-root node to the smallest node in its set. `nodes` must be sorted."""
    has_parent = nodes != nodes[roots]
    return pa.table({"node": nodes[has_parent], "parent": nodes[roots[has_parent]]})


def _contract_to_stars(links: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        [links["node"].to_numpy(), links["parent"].to_numpy()], return_inverse=True
    )
    return build_star_edges(
        nodes, union_sets(np.arange(len(nodes)), *endpoints.reshape(2, -1))
    )
