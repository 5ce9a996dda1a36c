"""Distributed connected components for graphs that are too large for one machine.

Each task contracts a bounded partition of the edges into stars. Large-star and small-star steps (Kiveris et al., 2014)
then merge components across partitions, in a number of iterations that is logarithmic in the component size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.operators.joins import salted_join
from tenura.storage.scratch import materialize

EDGES_PER_TASK = 1_000_000


def find_component_roots(
    edge_list: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `node` in an edge list (two long columns) to its `root`, the smallest node in its component.

    Root nodes have no row of their own.
    """
    edges = materialize(edge_list.toDF("node", "root"), "links")
    while True:
        partitioned_edges = edges.repartition(edges.count() // links_per_task + 1)
        stars = materialize(
            partitioned_edges.mapInArrow(_contract_partition, "node long, root long"),
            "stars",
        )
        if _stars_are_disjoint(stars):
            return stars
        edges = _small_star(_large_star(stars))


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, (left, right) = np.unique(
        np.concatenate(endpoints, axis=1), return_inverse=True
    )
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root != root[root]).any():
            root = root[root]
    is_child = nodes != nodes[root]
    yield pa.record_batch({"node": nodes[is_child], "root": nodes[root[is_child]]})


def _stars_are_disjoint(stars: DataFrame) -> bool:
    """Return whether every node that has a root appears in exactly one edge."""
    endpoints = stars.select(F.posexplode(F.array("node", "root")))
    degrees = endpoints.groupBy("col").agg(
        F.bool_or(F.col("pos") == 0).alias("has_root"), F.count("*").alias("edges")
    )
    return degrees.filter("has_root AND edges > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its neighbourhood minimum. Edges always point to the smaller node."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    joined = salted_join(edges, min_neighbours, ["root"], ["node"])
    return materialize(
        joined.select("node", F.coalesce("smallest", "root").alias("root")).distinct(),
        "links",
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    joined = (
        salted_join(edges, min_neighbours, ["node"], ["root"])
        .filter("root <> smallest")
        .select("root", "smallest")
    )
    return materialize(
        min_neighbours.union(joined).toDF("node", "root").distinct(), "links"
    )
