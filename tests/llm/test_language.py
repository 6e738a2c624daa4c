"""Test code lengths against a reference PPM model and language identification accuracy on held-out documents."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aerostrata.llm import language, queries
from tests.comparison import get_data_folder
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    read_corpus_table,
    table,
    with_conflicting_columns,
)

SYLLABLES = {"aa": "ka lo mi ne su", "bb": "sch ür ei ung ka"}
TRAINING = [
    (lang, generate_text(seed, 80, syllables))
    for lang, syllables in SYLLABLES.items()
    for seed in range(6)
]


def make_labelled_df(spark, rows):
    return table(spark, rows, "lang string, text string")


def reference_ngram_bits(training_texts, text, order):
    context_counts = defaultdict(Counter)
    for training_text in training_texts:
        for i, byte in enumerate(training_text):
            for length in range(min(order, i) + 1):
                context_counts[training_text[i - length : i]][byte] += 1
    bits = 0.0
    for i, byte in enumerate(text):
        excluded = set()
        for counts in filter(
            None,
            (
                context_counts[text[i - length : i]]
                for length in range(min(order, i), -1, -1)
            ),
        ):
            total = len(counts) + sum(
                count for symbol, count in counts.items() if symbol not in excluded
            )
            bits -= math.log2(counts.get(byte, len(counts)) / total)
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    return language.train(
        make_labelled_df(
            spark,
            [*TRAINING, *TRAINING[:2], (None, "unlabelled"), ("cc", None), ("dd", "")],
        )
    )


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference(spark, model, order):
    model = (
        model
        if order == model.order
        else language.train(make_labelled_df(spark, TRAINING), order)
    )
    texts = [*EDGE_CASE_TEXTS[1:], generate_text(9, 50), TRAINING[-1][1], ""]
    training_sets = [
        [text.encode() for label, text in TRAINING if label == lang]
        for lang in SYLLABLES
    ]
    expected = [
        [reference_ngram_bits(training_texts, text.encode(), order) for text in texts]
        for training_texts in training_sets
    ]
    assert np.allclose(model.code_lengths(pa.array(texts)), expected, rtol=1e-12)


@pytest.mark.parametrize("context", [b"", b"k", b" ka", b"zka", b"zzz"])
def test_conditional_probabilities_sum_to_one(model, context):
    ngrams = np.array(
        [int.from_bytes(b"\1" + context + bytes([byte]), "big") for byte in range(256)]
    )
    assert np.exp2(-model.trees["aa"].code_lengths(ngrams)).sum() == pytest.approx(1)


def test_edge_case_documents(spark, model):
    suffix_dominated_text = (
        generate_text(7, 2_000, SYLLABLES["aa"])
        + (" " + generate_text(8, 2_000, SYLLABLES["bb"])) * 200
    )
    texts = [
        None,
        "",
        "12 + 34",
        "kalomi nesu",
        (None, "kalomi nesu"),
        suffix_dominated_text,
        "漢字と仮名",
    ]
    docs = with_conflicting_columns(make_documents_df(spark, texts))
    rows = language.identify_languages(
        docs.withColumn("score", F.lit("replaced")), model
    ).collect()
    assert [row.lang_pred for row in rows[:6]] == [
        "und",
        "und",
        "und",
        "aa",
        "aa",
        "bb",
    ]
    assert [row.score for row in rows[:3]] == [0, 0, 0] and all(
        0.5 <= row.score <= 1 for row in rows[3:]
    )
    filtered_rows = language.filter_by_language_score(docs, model).collect()
    assert [row.doc_id for row in filtered_rows] == [3, None, 5]
    assert_conflicting_columns_preserved(rows + filtered_rows)


def test_breaks_ties_alphabetically(spark):
    tied_model = language.train(
        make_labelled_df(spark, [("zz", "same text"), ("yy", "same text")])
    )
    assert language.identify_languages(
        make_documents_df(spark, ["same"]), tied_model
    ).first()[2:4] == ("yy", 0.5)


def test_training_sample_is_bounded_and_covers_all_languages(spark):
    rows = [("aa", generate_text(seed, 20)) for seed in range(500)] + [
        ("bb", generate_text(0, 5_000))
    ]
    trees = language.train(make_labelled_df(spark, rows), sample_bytes=2_000).trees
    assert 2_000 <= trees["aa"].totals[0] < 2_200 and trees["bb"].totals[0] == len(
        rows[-1][1]
    )


def test_empty_tables(spark, model):
    empty_model = language.train(make_labelled_df(spark, []))
    assert language.identify_languages(
        make_documents_df(spark, ["words"]), empty_model
    ).first()[2:] == ("und", 0, None)
    assert (
        language.identify_languages(make_documents_df(spark, []), model).collect() == []
    )


def test_held_out_accuracy(spark):
    data_dir = get_data_folder("sf0.01")
    labels = {
        row["doc_id"]: row["lang"] for row in read_corpus_table(data_dir, "documents")
    }
    rows = queries.language_id(spark, data_dir).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert (
        len(rows) == len(labels)
        and 0.2 < len(is_correct) / len(rows) < 0.3
        and np.mean(is_correct) > 0.97
    )
