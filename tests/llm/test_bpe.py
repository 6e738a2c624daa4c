"""Test that BPE encoding and decoding exactly match the reference ``tokenizers`` library."""

import hashlib
import json
import sys
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aerostrata.llm import bpe, queries, words
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_corpus_table,
    table,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary()


@pytest.fixture(scope="module")
def prefixes(vocabulary):
    return bpe.PrefixTable(vocabulary, bpe.SuffixAutomaton(vocabulary))


FRAGMENTS = [
    *words.WHITE_SPACE,
    *"aé,.'1!\x1f",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
    "<|end",
    "è",
    "à",
]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encoding_matches_reference_for_arbitrary_text(prefixes, library_ids, texts):
    encoder = words.WordEncoder(prefixes.encode_all)
    assert encoder(pa.array(texts)).to_pylist() == list(map(library_ids, texts))


def test_unicode_letter_classification_matches_reference(prefixes, library_ids):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x34000, 16),
        sys.maxunicode,
    ]
    texts = [
        "".join(f"{chr(cp)}'s" for cp in code_points[i : i + 64])
        for i in range(0, len(code_points), 64)
    ]
    assert [
        ascii(text[0])
        for text, ids in zip(texts, prefixes.encode_all(texts))
        if ids != library_ids(text)
    ] == []


def test_word_cache_eviction_does_not_affect_encoding(
    prefixes, library_ids, monkeypatch
):
    monkeypatch.setattr(words, "_REMEMBERED_BYTES", 1000)
    encoder = words.WordEncoder(prefixes.encode_all)
    for text in (generate_text(seed, 30) for seed in range(6)):
        assert encoder(pa.array([text])).to_pylist() == [library_ids(text)]


def test_unreachable_tokens_are_never_emitted(tmp_path):
    config = json.loads(words.read_tokenizer())
    merges = [
        ["b", "c"],
        ["a", "b"],
        ["ab", "c"],
        ["a", "a"],
        ["aa", "a"],
        ["aa", "aa"],
        ["c", "a"],
        ["a", "ab"],
    ]
    tokens = [token for token in config["model"]["vocab"] if len(token) == 1] + list(
        map("".join, merges)
    )
    config["model"] |= {
        "vocab": {token: token_id for token_id, token in enumerate(reversed(tokens))},
        "merges": merges,
    }
    (path := tmp_path / "small.json").write_text(
        json.dumps(config | {"added_tokens": []})
    )
    small_vocab = bpe.Vocabulary(str(path))
    reference_tokenizer = Tokenizer.from_file(str(path))
    texts = [
        "".join(letters)
        for length in range(8)
        for letters in product("abc", repeat=length)
    ]
    ids = bpe.PrefixTable(small_vocab, bpe.SuffixAutomaton(small_vocab)).encode_all(
        texts
    )
    assert list(ids) == [reference_tokenizer.encode(text).ids for text in texts]


def test_rejects_unsupported_tokenizer(tmp_path):
    config = json.loads(words.read_tokenizer()) | {"normalizer": {"type": "Lowercase"}}
    (path := tmp_path / "lower.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary(str(path))


def test_edge_case_and_long_texts_round_trip(spark, vocabulary, library_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
        "a" * 200_001,
        generate_text(1, 50_000),
    ]
    encoded_df = with_conflicting_columns(make_documents_df(spark, texts)).withColumn(
        "ids", bpe.encode("text", vocabulary)
    )
    decoded_df = encoded_df.withColumn("decoded", bpe.decode("ids", vocabulary))
    expected = [(library_ids(text), text or "") for text in texts]
    assert [(row.ids, row.decoded) for row in sorted(decoded_df.collect())] == expected
    assert decoded_df.filter("doc_id < 0").collect() == []


def test_decoding_matches_reference_for_edge_case_ids(
    spark, vocabulary, tokenizer, library_ids
):
    emoji_ids = library_ids("\N{GRINNING FACE}")
    id_lists = [
        [],
        emoji_ids[:1],
        emoji_ids[::-1],
        [50256, 99_999, 0],
        *([lead_id, 254, 222, 0] for lead_id in range(120, 188)),
    ]
    ids_df = table(
        spark, [(ids,) for ids in [*id_lists, None, [None, -1, 0]]], "ids array<int>"
    )
    decoded = [
        text for (text,) in ids_df.select(bpe.decode("ids", vocabulary)).collect()
    ]
    assert decoded == [
        *(tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
        "!",
    ]


def test_sample_digests_match_reference(spark, sample, library_ids):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = [
        (row["doc_id"], row["text"], library_ids(row["text"]))
        for row in read_corpus_table(sample, "documents")
    ]
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in encoded
    ]
    assert sorted(queries.bpe_round_trip(spark, sample).collect()) == sorted(expected)
