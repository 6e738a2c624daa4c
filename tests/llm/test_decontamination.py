"""Test the prefix-filtered join against a brute-force sliding-window reference implementation."""

import random
import re

import pytest

from aerostrata.llm import queries
from aerostrata.llm.decontamination import decontaminate, measure_contamination
from tests.comparison import assert_matches_sql_definition, get_data_folder
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    make_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
)


def make_benchmark_df(spark, items):
    return table(spark, items, "item_id bigint, text string")


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def reference_contamination(
    text, items, window_words=13, shingle_words=5, containment_percent=100
):
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item_text))
        for item_id, item_text in items
        if tokenize_words(item_text)
    ):
        window_size = min(len(item_words), window_words)
        shingle_size = min(window_size, shingle_words)
        offsets = range(window_size - shingle_size + 1)
        for item_start in range(len(item_words) - window_size + 1):
            for doc_start in range(len(words) - window_size + 1):
                num_matches = sum(
                    words[doc_start + i : doc_start + i + shingle_size]
                    == item_words[item_start + i :][:shingle_size]
                    for i in offsets
                )
                if 100 * num_matches >= containment_percent * len(offsets):
                    matched_positions.update(range(doc_start, doc_start + window_size))
                    matched_ids.add(item_id)
    return (
        len(words),
        sorted(matched_positions),
        sorted(map(str, matched_ids - {None})),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


def assert_matches_reference(spark, texts, items, **options):
    result_df = measure_contamination(
        with_conflicting_columns(make_documents_df(spark, texts)),
        make_benchmark_df(spark, items),
        **options,
    )
    rows = sorted(result_df.collect())
    assert [row[-4:] for row in rows] == [
        reference_contamination(text, items, **options) for text in texts
    ]
    assert_conflicting_columns_preserved(rows)
    assert_no_python_udfs(result_df)
    return rows


def test_edge_case_documents_and_items_match_reference(spark, either_size):
    item_words = [f"w{i}" for i in range(20)]
    passage = " ".join(item_words)
    window = " ".join(item_words[3:16])
    items = [
        (10, passage),
        (9, window),
        (9, window),
        (3, "École X"),
        (4, "solo"),
        (None, "no id"),
        (5, None),
        (6, "?"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *[passage.upper().replace(" ", ",\n")] * 2,
        " ".join(item_words[:12]),
        passage.replace("w15", "other"),
        *(
            f"{generate_text(0, num_filler_words)} {window}"
            for num_filler_words in (247, 248, 5_000)
        ),
        *("école x", "ÉCOLE x", "École", "solo solo and no id"),
    ]
    rows = assert_matches_reference(spark, texts, items)
    assert [row.contaminated for row in rows[-7:]] == [
        True,
        False,
        False,
        False,
        True,
        False,
        True,
    ]


@pytest.mark.parametrize("percent", [100, 60])
def test_small_vocabulary_texts_match_reference(spark, percent):
    rng = random.Random(percent)
    texts = [" ".join(rng.choices("abcd", k=rng.randrange(60))) for _ in range(60)]
    items = [
        (item_id, " ".join(rng.choices("abcd", k=rng.randrange(4, 14))))
        for item_id in range(12)
    ]
    rows = assert_matches_reference(
        spark,
        texts,
        items,
        window_words=6,
        shingle_words=2,
        containment_percent=percent,
    )
    assert 5 < sum(row.contaminated for row in rows) < 60


def test_drops_only_contaminated_rows(spark):
    docs = with_conflicting_columns(
        make_documents_df(
            spark,
            [(1, "a secret question"), (1, "clean"), (None, None), (2, "x"), (2, "x")],
        )
    )
    clean_rows = decontaminate(
        docs, make_benchmark_df(spark, [(1, "Secret question?")])
    ).collect()
    assert sorted((row[:2] for row in clean_rows), key=str) == [
        (1, "clean"),
        (2, "x"),
        (2, "x"),
        (None, None),
    ]
    assert_conflicting_columns_preserved(clean_rows)


def test_empty_tables(spark):
    assert (
        decontaminate(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "question")])
        ).collect()
        == []
    )
    assert_matches_reference(spark, ["some words"], [])


def test_sample_matches_sql_definition(spark):
    data_dir = get_data_folder("sf0.001")
    assert_matches_sql_definition(
        queries.benchmark_contamination(spark, data_dir),
        "benchmark_contamination",
        data_dir,
    )
