"""Group linked near duplicates into connected components without materializing all pairs.

Each task reduces the links it finds to a spanning forest with one link per node. The forests from all tasks are then
contracted by iterative joins until each component is a single node.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostrata.operators.joins import enrich
from aerostrata.operators.materialize import (
    broadcast_if_small,
    checkpoint,
    checkpoint_and_measure,
)

_MAX_BUFFERED_LINKS = 1 << 19
_RANDOM_PRIORITY_INTERVAL = 3


def spanning_forest(link_batches: Iterable[np.ndarray]) -> np.ndarray:
    """Reduce batches of links, each of shape (2, n), to one link from each node to its component's minimum node."""
    buffer = [np.empty((2, 0), np.int64)]
    new_link_count = 0
    for links in link_batches:
        buffer.append(links)
        new_link_count += links.shape[1]
        if new_link_count > _MAX_BUFFERED_LINKS:
            buffer = [_contract_to_stars(np.hstack(buffer))]
            new_link_count = 0
    return _contract_to_stars(np.hstack(buffer))


def _contract_to_stars(links: np.ndarray) -> np.ndarray:
    nodes, endpoints = np.unique(links, return_inverse=True)
    endpoints = endpoints.reshape(links.shape)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[parent]])


def assign_component_ids(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Assign each ``node`` that has links or duplicates the minimum id in its component, as ``component_id``.

    Args:
        nodes: One row per ``node``, with the number of rows it represents (``copies``) and their ``least_id``.
        links: Undirected pairs of ``node`` and ``other``; duplicates are allowed.
    """
    labelled = enrich(nodes, connected_components(links), ["node"], "left").filter(
        "copies > 1 OR component IS NOT NULL"
    )
    labelled = checkpoint(
        labelled.select(
            "node", "least_id", F.coalesce("component", "node").alias("component")
        )
    )
    component_ids = labelled.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    return enrich(labelled, component_ids, ["component"], "inner").select(
        "node", "component_id"
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked ``node`` with its ``component``, identified by a representative node.

    Each iteration relabels every node with the first in priority order among itself and its neighbours, then drops
    self-loops. Ordering by node id contracts a star in one iteration. Periodically using a pseudorandom order
    (Bögeholz et al., 2020) keeps the iteration count logarithmic even for a long, sorted chain.
    """
    links, link_count = checkpoint_and_measure(
        links.filter("node != other").select("node", "other"), F.count("*")
    )
    labels = links.select("node", F.col("other").alias("component"))
    for step in count(1):
        if not link_count:
            return labels
        preferred = F.when(
            _priority("node", step) < _priority("other", step), F.col("node")
        ).otherwise(F.col("other"))
        candidates = links.select(
            F.explode(F.array("node", "other")).alias("old"), preferred.alias("new")
        )
        mapping = broadcast_if_small(
            candidates.groupBy("old").agg(
                F.min_by("new", _priority("new", step)).alias("new")
            )
        )
        labels = (
            mapping.toDF("node", "component")
            if step == 1
            else _relabel_nodes(labels, "component", mapping)
        )
        contracted = _relabel_nodes(
            _relabel_nodes(links, "node", mapping), "other", mapping
        ).filter("node != other")
        links, link_count = checkpoint_and_measure(contracted, F.count("*"))


def _priority(node_col: str, step: int) -> Column:
    return (
        F.col(node_col)
        if step % _RANDOM_PRIORITY_INTERVAL
        else F.xxhash64(F.lit(step), node_col)
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = df.join(mapping.withColumnRenamed("old", column), column, "left")
    return joined.withColumn(column, F.coalesce("new", column)).select(df.columns)
