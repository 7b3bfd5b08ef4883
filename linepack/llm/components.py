"""Connected components over a distributed edge table or the edges of a single batch."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from linepack.llm.frames import store


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for each endpoint of the edges ``a, b``.

    Each component is labelled with one of its node ids. The graph is contracted until no edges
    remain: every node is relabelled with the first member of its neighbourhood in a pseudo-random
    order. Each iteration removes a constant fraction of the nodes, so even a long chain converges
    in O(log n) iterations.

    Partial aggregation reduces the edges of high-degree nodes. All joins are between materialized
    tables and are not followed by an aggregation on the join key, which lets adaptive query
    execution (AQE) split skewed keys.
    """
    label_mappings = []
    edges = store(_normalize_edges(edges), "links")
    while not edges.isEmpty():
        labels = store(_min_hash_neighbours(edges, seed=len(label_mappings)), "names")
        label_mappings.append(labels)
        for endpoint in ("a", "b"):
            labelled_edges = edges.join(labels.toDF(endpoint, "name"), endpoint)
            edges = labelled_edges.drop(endpoint).withColumnRenamed("name", endpoint)
        edges = store(_normalize_edges(edges), "links")
    components = (
        label_mappings.pop() if label_mappings else edges.toDF("node", "component")
    )
    for labels in reversed(label_mappings):
        joined = labels.join(components.toDF("component", "later"), "component", "left")
        components = joined.select(
            "node", coalesce("later", "component").alias("component")
        )
    return store(components, "components")


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets containing ``a[i]`` and ``b[i]`` in place (union-find).

    ``roots`` maps each element to the smallest member of its set.
    """
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    # The hash is a permutation of 64-bit values, so distinct nodes never collide.
    a_if_lower = when(xxhash64(lit(seed), "a") < xxhash64(lit(seed), "b"), col("a"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        a_if_lower.otherwise(col("b")).alias("offer"),
    )
    return candidates.groupBy("node").agg(
        min_by("offer", xxhash64(lit(seed), "offer")).alias("component")
    )
