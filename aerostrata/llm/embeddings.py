"""Near-duplicate detection for embeddings, using an inverted multi-index and exact cosine verification.

Each distinct vector is indexed as a *member* of its nearest cell and, as a *query*, probes enough nearby cells to
reach the target recall. Consecutive cells are grouped into *bands*. A band's members and queries are compared in tiles
of bounded size, regardless of skew. Each tile returns link counts and a spanning forest instead of all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, isqrt, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostrata.llm.batches import flatten, iter_slices
from aerostrata.llm.corpus import join_lookup
from aerostrata.llm.linking import assign_component_ids, spanning_forest
from aerostrata.llm.multi_index import MultiIndex
from aerostrata.operators.frames import union_all
from aerostrata.operators.joins import enrich
from aerostrata.operators.materialize import checkpoint

_VECTORS_PER_CELL = 8
_SAMPLES_PER_CODEWORD = 8
_BLOCK_ROWS = 1024
_BLOCK_COSINES = 1 << 19


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for near-duplicate search.

    Attributes:
        min_cosine: Minimum cosine similarity for two vectors to be linked.
        target_recall: Fraction of true links that the probes must find.
        sample_rows: Maximum number of vectors used to fit the codebooks.
        recall_queries: Number of sampled vectors compared with all vectors by brute force to measure recall.
        tile_values: Approximate limit on member vector components per tile; the limit for queries is four times this.
    """

    min_cosine: float = 0.9
    target_recall: float = 0.95
    sample_rows: int = 16_384
    recall_queries: int = 1024
    tile_values: int = 1 << 19


@dataclass(frozen=True)
class CalibratedIndex:
    """An index with its probe count per query and measured recall (None if calibration found no true links)."""

    index: MultiIndex
    probes: int
    recall: float | None


def group_similar_vectors(
    df: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Add near-duplicate groups to rows of ``vec_id`` and ``embedding``, using double-precision cosine similarity.

    ``n_links`` counts the other directly linked rows, ``component_id`` is the minimum id in the connected component,
    and ``kept`` marks rows with that id. ``recall`` is the measured recall of the search that found a row's links.

    Vectors that are null, empty or zero, or contain a null or non-finite component, are never linked. Neither are
    vectors of different dimensions. Identical vectors, including duplicate rows, are searched once and always linked.
    Rows with a null id can be linked but do not determine the component id.
    """
    vector = F.col("embedding")
    is_valid = F.forall(vector, lambda x: F.abs(x) < float("inf")) & F.exists(
        vector, lambda x: x != 0
    )
    distinct = df.filter(is_valid).groupBy(vector.alias("vector"))
    distinct = distinct.agg(
        F.min("vec_id").alias("least_id"), F.count("*").alias("copies")
    )
    nodes = checkpoint(distinct.withColumn("node", F.monotonically_increasing_id()))

    all_links = [
        nodes.limit(0).selectExpr(
            "node", "node AS other", "0L AS links", "double(NULL) AS recall"
        )
    ]
    for dim, count in (
        nodes.groupBy(F.size("vector")).count().filter("count > 1").collect()
    ):
        dim_nodes = nodes.filter(F.size("vector") == dim).drop("least_id")
        calibrated = calibrate(dim_nodes, count, config)
        links = _link_similar_nodes(
            dim_nodes,
            count,
            max(config.tile_values // dim, 1),
            calibrated,
            config.min_cosine,
        )
        all_links.append(
            links.withColumn("recall", F.lit(calibrated.recall).cast("double"))
        )
    all_links = checkpoint(union_all(all_links))

    degrees = all_links.groupBy("node").agg(
        F.sum("links").alias("links"), F.max("recall").alias("recall")
    )
    grouped = enrich(
        nodes,
        enrich(assign_component_ids(nodes, all_links), degrees, ["node"]),
        ["node"],
        "inner",
    )
    n_links = F.expr("coalesce(links, 0) + copies - 1").alias("n_links")

    def build_output_columns(match: Column) -> dict[str, Column]:
        component_id = F.coalesce(match["component_id"], "vec_id")
        return {
            "n_links": F.coalesce(match["n_links"], F.lit(0)),
            "component_id": component_id,
            "kept": component_id.eqNullSafe(F.col("vec_id")),
            "recall": match["recall"],
        }

    return join_lookup(
        df,
        vector,
        grouped.select("vector", n_links, "component_id", "recall"),
        build_output_columns,
    )


def calibrate(vectors: DataFrame, count: int, config: SearchConfig) -> CalibratedIndex:
    """Fit an index to ``count`` distinct values of ``vector`` and find the minimum probe count for the target recall.

    The target must be met both for the true links of the sampled queries and for synthetic neighbours at exactly
    ``min_cosine``. The latter are the worst case, and cover links too rare to appear in a sample.
    """
    sample_key = F.xxhash64("vector") / 2.0**64 + 0.5
    candidates = (
        vectors.filter(sample_key <= 2 * config.sample_rows / count)
        .select("vector", sample_key.alias("draw"))
        .toArrow()
    )
    sample = _to_unit_vectors(
        candidates.sort_by("draw")["vector"][: config.sample_rows].combine_chunks()
    )
    num_codewords = min(
        isqrt(count // _VECTORS_PER_CELL), len(sample) // _SAMPLES_PER_CODEWORD
    )
    index = MultiIndex.fit(sample, max(num_codewords, 1))
    queries = sample[: config.recall_queries]

    def count_required_probes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in map(
            _to_unit_vectors,
            iter_slices(
                (batch["vector"] for batch in batches), _BLOCK_ROWS * queries.shape[1]
            ),
        ):
            cells = index.cells(block)
            is_linked = queries @ block.T >= config.min_cosine
            probe_counts = [np.empty(0, np.int64)]
            for query in np.flatnonzero(is_linked.any(axis=1)):
                neighbours = np.flatnonzero(is_linked[query])
                neighbours = neighbours[
                    (block[neighbours] != queries[query]).any(axis=1)
                ]
                neighbour_cells, cell_counts = np.unique(
                    cells[neighbours], return_counts=True
                )
                probe_counts.append(
                    np.repeat(
                        index.probes_to_reach(queries[query], neighbour_cells),
                        cell_counts,
                    )
                )
            yield pa.record_batch(
                list(np.unique(np.concatenate(probe_counts), return_counts=True)),
                ["probes", "links"],
            )

    histogram = vectors.select("vector").mapInArrow(
        count_required_probes, "probes bigint, links bigint"
    )
    probe_counts, link_counts = (
        np.array(sorted(histogram.groupBy("probes").sum("links").collect()), np.int64)
        .reshape(-1, 2)
        .T
    )
    recall = np.cumsum(link_counts) / max(link_counts.sum(), 1)
    synthetic_cells = index.cells(_rotate_randomly(queries, config.min_cosine))
    synthetic_probes = [
        index.probes_to_reach(query, cell)[0]
        for query, cell in zip(queries, synthetic_cells[:, None])
    ]
    lower_bounds = [
        np.quantile(synthetic_probes, config.target_recall, method="higher"),
        *probe_counts[recall >= config.target_recall][:1],
    ]
    num_probes = int(max(lower_bounds))
    return CalibratedIndex(
        index,
        num_probes,
        (
            float(link_counts[probe_counts <= num_probes].sum() / link_counts.sum())
            if len(link_counts)
            else None
        ),
    )


def _link_similar_nodes(
    nodes: DataFrame,
    count: int,
    tile_rows: int,
    calibrated: CalibratedIndex,
    min_cosine: float,
) -> DataFrame:
    """Return, per linked ``node`` and tile, the number of ``links`` found and an ``other`` node in its component."""
    index = calibrated.index
    num_probes = calibrated.probes

    @F.arrow_udf("array<int>")
    def nearest_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            for start in range(0, len(vectors), _BLOCK_ROWS):
                cells = index.traverse(
                    _to_unit_vectors(vectors[start : start + _BLOCK_ROWS]), num_probes
                )
                yield pa.ListArray.from_arrays(
                    np.arange(len(cells) + 1) * num_probes, cells.ravel()
                )

    cells_per_band = ceil(index.cell_count * min(tile_rows / (2 * count), 1))

    def get_band(cell: Column) -> Column:
        return F.floor(cell / cells_per_band)

    indexed = checkpoint(nodes.withColumn("cells", nearest_cells("vector"))).withColumn(
        "home", F.col("cells")[0]
    )
    members = indexed.withColumns(
        {"band": get_band(F.col("home")), "is_member": F.lit(True)}
    )
    queries = indexed.withColumn(
        "band", F.explode(F.array_distinct(F.transform("cells", get_band)))
    ).withColumns(
        {
            "cells": F.filter("cells", lambda cell: get_band(cell) == F.col("band")),
            "is_member": F.lit(False),
        }
    )
    combined = members.unionByName(queries)
    chunk_counts = combined.groupBy("band").agg(
        F.ceil(F.count_if("is_member") / tile_rows).alias("member_chunks"),
        F.ceil(F.count_if(~F.col("is_member")) / (4 * tile_rows)).alias("query_chunks"),
    )

    def salt_or_replicate(is_salted_side: Column, chunk_count_col: str) -> Column:
        salt = F.array(F.pmod(F.xxhash64("node"), chunk_count_col))
        return F.explode(
            F.when(is_salted_side, salt).otherwise(
                F.sequence(F.lit(0), F.col(chunk_count_col) - 1)
            )
        )

    def verify_tile(tile: pa.Table) -> pa.Table:
        copies = tile["copies"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        node_ids, row_to_node = np.unique(tile["node"].to_numpy(), return_inverse=True)

        def accumulate_links(pairs: np.ndarray) -> np.ndarray:
            np.add.at(
                link_counts, row_to_node[pairs].ravel(), copies[pairs[::-1]].ravel()
            )
            return row_to_node[pairs]

        linked_nodes, roots = spanning_forest(
            map(accumulate_links, _linked_pairs(tile, index.cell_count, min_cosine))
        )
        return pa.table(
            {
                "node": node_ids[linked_nodes],
                "other": node_ids[roots],
                "links": link_counts[linked_nodes],
            }
        )

    return (
        enrich(combined, chunk_counts.filter("member_chunks > 0"), ["band"], "inner")
        .withColumn(
            "member_chunk", salt_or_replicate(F.col("is_member"), "member_chunks")
        )
        .withColumn(
            "query_chunk", salt_or_replicate(~F.col("is_member"), "query_chunks")
        )
        .drop("member_chunks", "query_chunks")
        .groupBy("band", "member_chunk", "query_chunk")
        .applyInArrow(verify_tile, "node bigint, other bigint, links bigint")
    )


def _linked_pairs(
    tile: pa.Table, cell_count: int, min_cosine: float
) -> Iterator[np.ndarray]:
    """Yield row indices of linked query-member pairs. A link found both ways is emitted from the smaller node only."""
    vectors = _to_unit_vectors(tile["vector"].combine_chunks())
    node_ids, home_cells, is_member = (
        tile[name].to_numpy() for name in ("node", "home", "is_member")
    )
    cells, offsets = flatten(tile["cells"].combine_chunks())
    probe_rows = np.repeat(np.arange(len(tile)), np.diff(offsets))
    is_member_probe = is_member[probe_rows]
    member_probe_keys = np.sort(
        np.append(
            probe_rows[is_member_probe] * cell_count + cells[is_member_probe],
            len(tile) * cell_count,
        )
    )
    queries_by_cell = _group_by_cell(
        probe_rows[~is_member_probe], cells[~is_member_probe]
    )
    for cell, members in _group_by_cell(
        np.flatnonzero(is_member), home_cells[is_member]
    ).items():
        queries = queries_by_cell.get(cell, members[:0])
        for block in np.array_split(
            queries, len(queries) * len(members) // _BLOCK_COSINES + 1
        ):
            query, member = np.nonzero(
                vectors[block] @ vectors[members].T >= min_cosine
            )
            query, member = block[query], members[member]
            reverse_keys = member * cell_count + home_cells[query]
            is_mutual = (
                member_probe_keys[np.searchsorted(member_probe_keys, reverse_keys)]
                == reverse_keys
            )
            yield np.stack([query, member])[
                :, (node_ids[query] < node_ids[member]) | ~is_mutual
            ]


def _group_by_cell(rows: np.ndarray, cells: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(cells)
    unique_cells, starts = np.unique(cells[order], return_index=True)
    return dict(zip(unique_cells.tolist(), np.split(rows[order], starts[1:])))


def _to_unit_vectors(lists: pa.Array) -> np.ndarray:
    vectors = flatten(lists)[0].astype(np.float64).reshape(len(lists), -1)
    # Scaling by a power of two is exact, and avoids overflow and underflow when squaring the components.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _rotate_randomly(vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Rotate each unit vector in a random direction so that its similarity to the original is ``cosine``."""
    orthogonal = np.random.default_rng(0).standard_normal(vectors.shape)
    orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(
        np.linalg.norm(orthogonal, axis=1, keepdims=True), np.finfo(float).tiny
    )
    return cosine * vectors + sqrt(1 - cosine**2) * orthogonal
