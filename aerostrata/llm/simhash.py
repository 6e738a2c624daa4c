"""SimHash near-duplicate detection using a segment-popcount embedding.

Each fingerprint is mapped to the popcounts of its segments. The Manhattan distance between two such points never
exceeds the Hamming distance between their fingerprints, so a range join on the points has no false negatives.

The range join is grid-based. The axes are split into bands, and two points within distance *r* differ in at most *r*
bands. There is one grid for each way of omitting *r* bands, so the two points share a cell in at least one grid.
Pairs within a cell are filtered by Manhattan distance, and the remaining candidates are verified by Hamming distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, count, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostrata.llm.batches import flatten, iter_slices
from aerostrata.llm.corpus import digest, null_to_empty, unused_column_prefix
from aerostrata.llm.linking import assign_component_ids, spanning_forest
from aerostrata.operators.joins import enrich
from aerostrata.operators.materialize import (
    broadcast_if_small,
    checkpoint,
    checkpoint_and_measure,
)

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_HASH_SEED = 42
_SEGMENTS = 32
# Mask for the low bit of each two-bit segment, and the probability that two random segments have equal popcounts.
_LOW_BITS = 0x5555555555555555
_EQUAL_COUNT_CHANCE = 3 / 8
_COMPARISONS_PER_SHUFFLE = 512
_SAMPLES_PER_CHUNK = 32
_SLICE_ITEMS = 1 << 20


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text. A bit is set if it is set in the XXH64 of over half the word shingles.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than ``shingle_words``
    words forms a single shingle. Null texts and texts with no words have fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_slices(batches, _SLICE_ITEMS):
            yield pa.array(
                [
                    _fingerprint(text_bytes, shingle_words)
                    for text_bytes in texts.to_pylist()
                ],
                pa.int64(),
            )

    return simhash(null_to_empty(text).cast("binary"))


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Null texts and texts with no words are matched normally on fingerprint 0. Duplicate rows and ids are preserved.
    Rows with null ids take part in matching, but ``component_id`` is null only if every id in the component is null.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(fingerprints, max_distance)


def group_fingerprints(
    df: DataFrame, max_distance: int = MAX_DISTANCE, chunk_rows: int = 1024
) -> DataFrame:
    """Add ``component_id`` to rows of ``doc_id`` and ``fingerprint``, linking those within ``max_distance`` bits.

    Fingerprints are deduplicated before the join. A cell with more than about ``chunk_rows`` points is split into
    chunks, and each pair of chunks is compared in a separate tile.
    """
    if not 0 <= max_distance < _SEGMENTS - 1:
        raise ValueError(f"max_distance must be between 0 and {_SEGMENTS - 2}")
    df = checkpoint(df.select("doc_id", F.col("fingerprint").alias("node")))
    distinct = df.groupBy("node").agg(
        F.min("doc_id").alias("least_id"), F.count("*").alias("copies")
    )
    nodes, node_count = checkpoint_and_measure(distinct, F.count("*"))
    tiles = _build_tiles(nodes, grid_masks(node_count, max_distance), chunk_rows)
    edges = tiles.mapInArrow(
        partial(_link_tiles, max_distance), "node bigint, other bigint"
    )
    return enrich(df, assign_component_ids(nodes, edges), ["node"]).select(
        "doc_id",
        F.col("node").alias("fingerprint"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate ``docs``, keeping one full row per :func:`group_near_duplicates` group by lowest ``doc_id``.

    Null ids sort last. Ties on id are broken by row content, so the result does not depend on input order.
    """
    doc_key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.col("doc_id").alias("id"),
        digest("text").alias("text"),
    )
    groups = group_near_duplicates(
        docs.select(doc_key.alias("doc_id"), "text"), shingle_words, max_distance
    )
    key_col = unused_column_prefix(docs)
    key_counts = groups.groupBy(
        F.col("doc_id").alias(key_col), F.expr("doc_id = component_id").alias("leads")
    ).count()
    duplicates, tie_count = checkpoint_and_measure(
        key_counts.filter("NOT leads OR count > 1"), F.count_if("leads")
    )
    deduplicated = docs.join(
        broadcast_if_small(duplicates.select(key_col)),
        doc_key == F.col(key_col),
        "left_anti",
    )
    if not tie_count:
        return deduplicated
    ties = docs.join(
        broadcast_if_small(duplicates.filter("leads").select(key_col)),
        doc_key == F.col(key_col),
        "left_semi",
    )
    packed = ties.select(doc_key.alias("identity"), F.struct("*").alias("row"))
    return deduplicated.union(
        packed.groupBy("identity")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )


def grid_masks(point_count: int, max_distance: int) -> list[int]:
    """Return one bitmask per grid that selects the grid's axes from an embedded point.

    The number of grids minimizes the estimated shuffle and comparison cost, so larger inputs get more and finer grids.
    """

    def estimate_cost(band_count: int) -> float:
        axes = _SEGMENTS * (band_count - max_distance) / band_count
        return comb(band_count, max_distance) * (
            _COMPARISONS_PER_SHUFFLE + point_count * _EQUAL_COUNT_CHANCE**axes
        )

    band_count = min(range(max_distance + 2, _SEGMENTS + 1), key=estimate_cost)
    bands = [
        sum(3 << 2 * axis for axis in range(band, _SEGMENTS, band_count))
        for band in range(band_count)
    ]
    masks = [
        sum(selected_bands)
        for selected_bands in combinations(bands, band_count - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def embed(fingerprints: Column) -> Column:
    """Replace each two-bit segment with its popcount, encoded in unary.

    With unary encoding, the Manhattan distance between two points is the number of bits in which they differ.
    """
    low = fingerprints.bitwiseAND(_LOW_BITS)
    high = F.shiftright(fingerprints, 1).bitwiseAND(_LOW_BITS)
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _build_tiles(nodes: DataFrame, masks: list[int], chunk_rows: int) -> DataFrame:
    """Return the ``members`` of each tile with at least two points, as interleaved fingerprints and points."""
    points = nodes.select(
        "node",
        embed(F.col("node")).alias("point"),
        F.explode(F.lit(masks)).alias("grid"),
    )
    bucketed = points.select(
        "node", "point", F.xxhash64("grid", F.expr("point & grid")).alias("cell")
    )
    # Cell sizes can be estimated from a sample because the number of chunks does not affect the result.
    stride = max(1, chunk_rows // _SAMPLES_PER_CHUNK)
    sample = bucketed.filter(F.pmod(F.hash("node"), F.lit(stride)) == 0)
    skewed = (
        sample.groupBy("cell")
        .agg(F.ceil(F.count("*") * stride / chunk_rows).alias("chunks"))
        .filter("chunks > 1")
    )
    chunks = F.coalesce("chunks", F.lit(1))
    salted = enrich(bucketed, skewed, ["cell"]).select(
        "*",
        F.pmod(F.xxhash64("node"), chunks).alias("own"),
        F.explode(F.sequence(F.lit(0), chunks - 1)).alias("met"),
    )
    tiles = salted.groupBy("cell", F.least("own", "met"), F.greatest("own", "met"))
    members = tiles.agg(
        F.collect_list(F.array("node", "point")).alias("members")
    ).filter(F.size("members") > 1)
    return members.select(F.flatten("members").alias("members"))


def _link_tiles(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in iter_slices((batch["members"] for batch in batches), _SLICE_ITEMS):
        yield pa.record_batch(
            list(spanning_forest(_close_pairs(tiles, max_distance))),
            names=["node", "other"],
        )


def _close_pairs(tiles: pa.Array, max_distance: int) -> Iterator[np.ndarray]:
    """Yield pairs within ``max_distance``, comparing members 1, 2, ... positions apart, vectorized over all tiles."""
    members, offsets = flatten(tiles)
    nodes, points = members.reshape(-1, 2).T
    tile_end = np.repeat(offsets[1:] // 2, np.diff(offsets) // 2)
    active = np.arange(len(nodes))
    for gap in count(1):
        active = active[active + gap < tile_end[active]]
        if not len(active):
            return
        candidates = active[
            np.bitwise_count((points[active] ^ points[active + gap]).view(np.uint64))
            <= max_distance
        ]
        pairs = np.stack([nodes[candidates], nodes[candidates + gap]])
        yield pairs[
            :, np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64)) <= max_distance
        ]
