"""Token files round-trip token ids losslessly, and corruption is detected."""

import json
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aerostrata.llm import queries
from aerostrata.llm.range_coder import (
    ID_BITS,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from aerostrata.llm.token_files import read_token_files, write_token_files
from aerostrata.llm.words import read_tokenizer
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_corpus_table,
    with_conflicting_columns,
)


def bits_per_id(ids):
    block = encode_block(ids)
    assert np.array_equal(decode_block(block), ids)
    return 8 * len(block) / len(ids)


def read_token_records(spark, path):
    rows = read_token_files(spark, str(path)).collect()
    return sorted(
        (row.start, row.doc_id, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist())
        for row in rows
    )


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.integers(0, 3) | st.integers(0, 2**ID_BITS - 1), min_size=1, max_size=200
    )
)
def test_block_encoding_round_trips(ids):
    assert decode_block(encode_block(np.array(ids))).tolist() == ids


def test_compression_uses_every_context_order():
    rng, count = np.random.default_rng(0), 300_001
    assert bits_per_id(rng.integers(0, 4096, count)) < 12.3
    assert bits_per_id(rng.geometric(0.5, count)) < 2.5
    assert bits_per_id(np.zeros(count, int)) < 0.15
    assert bits_per_id(np.arange(count) % 4093) < 0.5
    # Order-2 sequence: each id is determined by the previous two but cannot be predicted from just one.
    ids = [0, 1]
    while len(ids) < count:
        ids.append((ids[-1] - 5 * ids[-2]) % 97)
    assert len(set(zip(ids, ids[1:]))) > 20 * 97 and bits_per_id(np.array(ids)) < 1.5


def test_rejects_corrupt_blocks():
    block = encode_block(np.arange(50))
    # The blocks are corrupted on purpose.
    bit_flipped_blocks = [
        block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :] for i in range(len(block))
    ]
    for corrupt_block in [*bit_flipped_blocks, block[:-1], b""]:
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)


@pytest.mark.parametrize("ids", [[], [-1], [2**ID_BITS]])
def test_rejects_empty_or_out_of_range_ids(ids):
    with pytest.raises(ValueError):
        encode_block(np.array(ids, int))


def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, tmp_path, library_ids, override
):
    override({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (None, "no id"),
        (-5, generate_text(0, 30_000)),
        *enumerate(EDGE_CASE_TEXTS),
        *[(50, "a repeated row")] * 30,
    ]
    write_token_files(
        with_conflicting_columns(make_documents_df(spark, rows[::-1])),
        str(tmp_path / "ids"),
        block_ids=16,
    )
    ids_per_doc = [library_ids(text) + [0] for _, text in rows]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (offset, doc_id, len(ids), ids)
        for offset, (doc_id, _), ids in zip(offsets, rows, ids_per_doc)
    ]
    assert read_token_records(spark, tmp_path / "ids") == expected

    files = sorted((tmp_path / "ids").glob("*.parquet"))
    blocks = [
        block for path in files for block in pq.read_table(path)["block"].to_pylist()
    ]
    assert len(blocks) > len(files) > 4
    assert np.concatenate(list(map(decode_block, blocks))).tolist() == [
        token_id for ids in ids_per_doc for token_id in ids
    ]


def test_supports_custom_tokenizer_file(spark, tmp_path, library_ids):
    tokenizer_config = json.loads(read_tokenizer()) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "lower.json").write_text(json.dumps(tokenizer_config))
    write_token_files(
        make_documents_df(spark, ["Two WORDS", None]),
        str(tmp_path / "ids"),
        str(tmp_path / "lower.json"),
        7,
    )
    assert [row[3] for row in read_token_records(spark, tmp_path / "ids")] == [
        library_ids("two words") + [7],
        [7],
    ]


def test_handles_empty_input(spark, tmp_path):
    write_token_files(make_documents_df(spark, []), str(tmp_path / "ids"))
    assert read_token_records(spark, tmp_path / "ids") == []


def test_sample_corpus_index_matches_reference(spark, sample, library_ids):
    docs = sorted(
        (row["doc_id"], library_ids(row["text"]) + [0])
        for row in read_corpus_table(sample, "documents")
    )
    offsets = accumulate((len(ids) for _, ids in docs), initial=0)
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, ids), offset in zip(docs, offsets)
    ]
    assert sorted(queries.token_file_index(spark, sample).collect()) == expected
