"""Distributed connected components, and spanning forests of task-local subgraphs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from fleetgrain.llm.frames import store, join_aggregates
from fleetgrain.llm.tasks import map_batches
from fleetgrain.sources.scratch import LoopCheckpointer, short_lived_scratch


def spanning_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to the minimum node of its component, preserving connectivity."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while ((roots := parent[endpoints])[0] != roots[1]).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    non_root = parent != np.arange(len(nodes))
    return nodes[non_root], nodes[parent[non_root]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the component's minimum node, given edges as two bigint columns.

    Alternates the large-star and small-star steps of Kiveris et al. (2014) until the graph is a star forest. Each
    step is an aggregation and a join, so a high-degree node's edges are never collected in one place.
    """
    src, dst = edges.columns
    edges = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    checkpointer = LoopCheckpointer()
    (edges,) = checkpointer.store([edges.filter("node != root").distinct()])
    while not _is_star_forest(edges):
        with short_lived_scratch():
            (edges,) = checkpointer.store(
                [_small_star(store(_large_star(_contract_locally(edges))))]
            )
    return edges


def _contract_locally(edges: DataFrame) -> DataFrame:
    """Contract each batch's subgraph into stars, which reduces the number of iterations without a shuffle."""

    def contract_batch(batch: pa.RecordBatch) -> tuple:
        return spanning_edges(batch["node"].to_numpy(), batch["root"].to_numpy())

    return store(map_batches(edges, contract_batch, "node bigint, root bigint"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (centre, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(count("*").alias("links"), F.min("neighbour").alias("least"))
    )
    return degrees.filter("links > 1 AND least < centre").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = edges.groupBy(col("node").alias("centre")).agg(
        F.min("root").alias("least")
    )
    joined = join_aggregates(
        edges.withColumnRenamed("root", "centre"), min_neighbours, "centre", "left"
    )
    return joined.select("node", coalesce("least", "centre").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        join_aggregates(edges, min_neighbours, "node")
        .select(node.alias("node"), col("least").alias("root"))
        .distinct()
    )
