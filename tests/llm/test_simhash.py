"""SimHash near-duplicate groups match a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from aerostrata.llm import linking, queries, simhash
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    reference_connected_components,
    generate_text,
    read_corpus_table,
    table,
    with_conflicting_columns,
)


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 4])
        for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def brute_force_groups(fingerprints, max_distance=4):
    pairs = combinations(range(len(fingerprints)), 2)
    edges = [
        (i, j)
        for i, j in pairs
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= max_distance
    ]
    return reference_connected_components(len(fingerprints), edges)


def signed(bits):
    return bits - (bits >> 63 << 64)


def flip_random_bits(rng, bits, count, positions=range(64)):
    return bits ^ sum(1 << bit for bit in rng.sample(positions, count))


def test_sample_corpus_matches_brute_force(spark, sample):
    docs = sorted(
        (row["doc_id"], plain_fingerprint(row["text"]))
        for row in read_corpus_table(sample, "documents")
    )
    groups = brute_force_groups([bits for _, bits in docs])
    expected = [
        (doc_id, f"{bits:016x}", docs[group][0])
        for (doc_id, bits), group in zip(docs, groups)
    ]
    assert sorted(queries.simhash_duplicates(spark, sample).collect()) == expected


def test_edge_case_texts_match_brute_force(spark):
    long_text = generate_text(0, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e",
        "A\tB  C\nD E",
        "a b c d a b c d",
        long_text,
        long_text + " more",
    ]
    fingerprints = list(map(plain_fingerprint, texts))
    expected = list(
        zip(
            range(len(texts)),
            map(signed, fingerprints),
            brute_force_groups(fingerprints),
        )
    )
    assert (
        sorted(
            simhash.group_near_duplicates(
                with_conflicting_columns(make_documents_df(spark, texts))
            ).collect()
        )
        == expected
    )


@pytest.mark.parametrize("distance, chunk_rows", [(4, 1024), (4, 16), (2, 64)])
def test_pairs_chains_and_dense_clusters_match_brute_force(spark, distance, chunk_rows):
    rng = random.Random(1)
    base_fingerprints = [rng.getrandbits(64) for _ in range(300)]
    fingerprints = base_fingerprints + [
        flip_random_bits(rng, bits, rng.choice([distance, distance + 1]))
        for bits in base_fingerprints
    ]
    fingerprints += [
        flip_random_bits(rng, base_fingerprints[0], rng.randrange(8), range(44, 64))
        for _ in range(300)
    ]
    for _ in range(30):
        fingerprints.append(flip_random_bits(rng, fingerprints[-1], distance))
    rng.shuffle(fingerprints)
    fingerprints_df = table(
        spark, enumerate(map(signed, fingerprints)), "doc_id bigint, fingerprint bigint"
    )
    grouped_rows = sorted(
        simhash.group_fingerprints(fingerprints_df, distance, chunk_rows).collect()
    )
    assert [row.component_id for row in grouped_rows] == brute_force_groups(
        fingerprints, distance
    )


def test_embedding_distance_equals_manhattan_distance_of_segment_counts(spark):
    rng = random.Random(2)
    pairs = [(rng.getrandbits(64), rng.getrandbits(64)) for _ in range(50)]
    pairs_df = table(
        spark, [map(signed, pair) for pair in pairs], "one bigint, other bigint"
    )
    hamming_distance = F.bit_count(
        simhash.embed(F.col("one")).bitwiseXOR(simhash.embed(F.col("other")))
    )
    for (left_bits, right_bits), (distance,) in zip(
        pairs, pairs_df.select(hamming_distance).collect()
    ):
        counts = [
            (
                (left_bits >> shift & 3).bit_count(),
                (right_bits >> shift & 3).bit_count(),
            )
            for shift in range(0, 64, 2)
        ]
        assert (
            distance
            == sum(abs(left - right) for left, right in counts)
            <= (left_bits ^ right_bits).bit_count()
        )


@pytest.mark.parametrize("point_count", [0, 10**6, 10**8, 10**11])
def test_nearby_points_share_a_grid_cell_at_every_scale(point_count):
    rng = random.Random(3)
    masks = simhash.grid_masks(point_count, 4)
    differences = [flip_random_bits(rng, 0, 4) for _ in range(2000)]
    assert len(masks) < 400 and all(
        any(not difference & mask for mask in masks) for difference in differences
    )


def test_long_sorted_chain_forms_one_connected_component(spark, either_size):
    edges_df = table(
        spark,
        [(node, node + 1) for node in range(60) if node != 40],
        "node bigint, other bigint",
    )
    labels = dict(linking.connected_components(edges_df).collect())
    assert [labels[node] for node in range(61)] == [labels[0]] * 41 + [
        labels[60]
    ] * 20 and labels[0] != labels[60]


def test_deduplication_keeps_one_complete_row_per_group(spark, either_size):
    first, second, third, fourth = (generate_text(seed, 400) for seed in range(4))
    rows = [
        (3, first),
        (1, first + " x"),
        (None, first),
        (1, second),
        *[(5, third)] * 3,
        *[(None, fourth)] * 2,
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*rows, (8, None), (9, "")])
    )
    deduplicated_rows = simhash.drop_near_duplicates(docs).collect()
    assert (
        len(deduplicated_rows) == 5 and deduplicated_rows[0].__fields__ == docs.columns
    )
    assert {row[:2] for row in deduplicated_rows} == {
        (1, first + " x"),
        (1, second),
        (5, third),
        (None, fourth),
        (8, None),
    }
    assert_conflicting_columns_preserved(deduplicated_rows)


def test_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).collect() == []
