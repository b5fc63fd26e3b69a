"""Distributed connected components for graphs of any size.

Each task contracts its edges, in bounded batches, into a forest of stars, which avoids materialising every pair in a
dense cluster. Stars from different tasks are merged with the large-star and small-star operations of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014).
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.operators.joins import lookup_join
from staycast.sources.workspace import Materialiser, ship_package


def connected_components(
    adjacency_df: DataFrame, materialise: Materialiser, links_per_task: int = 500_000
) -> DataFrame:
    """Given rows of ``node`` and ``neighbours``, return each ``node`` with its component's minimum node as ``root``.

    Nodes are structs of non-null BIGINTs. The roots themselves are omitted. Every step is materialised, so losing an
    executor only recomputes that executor's part of one step.
    """
    ship_package(adjacency_df.sparkSession)
    contract = partial(_contract_edges, limit=links_per_task)
    schema = adjacency_df.selectExpr("node", "node AS root").schema

    def coalesce_edges(edges_df: DataFrame) -> DataFrame:
        return edges_df.coalesce(max(math.ceil(edges_df.count() / links_per_task), 1))

    edges_df = materialise(
        adjacency_df.select("node", "neighbours").mapInArrow(contract, schema)
    )
    while True:
        neighbours_df = coalesce_edges(edges_df).selectExpr(
            "node", "array(root) AS neighbours"
        )
        edges_df = materialise(neighbours_df.mapInArrow(contract, schema))
        if _is_forest_of_stars(coalesce_edges(edges_df)):
            return edges_df
        edges_df = materialise(_small_star(_large_star(edges_df, materialise)))


def _contract_edges(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    nodes, neighbours = [], []
    for batch in batches:
        nodes.append(batch["node"].take(batch["neighbours"].value_parent_indices()))
        neighbours.append(batch["neighbours"].flatten().cast(batch["node"].type))
        if sum(map(len, nodes)) >= limit:
            yield _find_local_components(pa.concat_arrays(nodes + neighbours))
            nodes, neighbours = [], []
    if nodes:
        yield _find_local_components(pa.concat_arrays(nodes + neighbours))


def _find_local_components(endpoints: pa.StructArray) -> pa.RecordBatch:
    """Find components in memory. The first half of ``endpoints`` holds the edge sources, the second their targets."""
    fields = np.array(endpoints.flatten())
    order = np.lexsort(fields[::-1])
    is_first = np.ones(len(endpoints), bool)
    ranks = np.empty(len(endpoints), np.int64)
    is_first[1:] = np.diff(fields[:, order]).any(axis=0)
    ranks[order] = np.cumsum(is_first) - 1

    nodes = endpoints.take(order[is_first])
    edges = ranks.reshape(2, -1)
    root = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    leaves = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes.take(leaves), "root": nodes.take(root[leaves])}
    )


def _min_root_per_node(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges_df: DataFrame, materialise: Materialiser) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined_df = lookup_join(
        edges_df,
        materialise(_min_root_per_node(edges_df)).withColumnRenamed("node", "root"),
        ["root"],
        "left",
    )
    return joined_df.selectExpr("node", "coalesce(least, root) AS root")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined_df = edges_df.join(_min_root_per_node(edges_df), "node")
    return joined_df.selectExpr(
        "IF(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_forest_of_stars(edges_df: DataFrame) -> bool:
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (node, is_leaf)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.bool_or("is_leaf").alias("is_leaf"), F.count("*").alias("degree")
    )
    return degrees_df.filter("is_leaf AND degree > 1").isEmpty()
