"""Write a corpus as compressed token ids, and read it back.

A directory of token files holds a single stream of token ids, sorted by ``doc_id``. The stream is split at document
boundaries into blocks encoded by :mod:`aerostrata.llm.range_coder`. Blocks are stored as uncompressed Parquet rows, so
Spark can commit them on any file system, retry failed tasks without duplicates and read each block independently::

    part      the zero-based index of the file's range partition
    offset    the number of tokens before the block within its partition
    size      the number of tokens in the block
    doc_ids   the ids of the documents in the block
    lengths   the number of tokens in each document
    block     the encoded token ids
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aerostrata.llm.batches import split_bytes, flatten, slice_bounds
from aerostrata.llm.corpus import null_to_empty
from aerostrata.llm.range_coder import decode_block, encode_block
from aerostrata.llm.words import (
    ID_LIST_TYPE,
    SLICE_BYTES,
    WordEncoder,
    byte_level_alphabet,
    is_single_pretoken,
    read_tokenizer,
    splits_at_words,
)
from aerostrata.operators.joins import enrich

# Rows are megabytes each, so the writer must check the row group size after every row.
_CONTAINER_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    block_ids: int = 3 << 20,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id`` and write the token ids to the new directory ``path``.

    Null or empty text is encoded as just ``end_id``. Every row is written, including duplicates: null document ids
    sort first, and ties are ordered by text hash. Other columns are dropped. Empty input produces a directory that
    reads back as an empty DataFrame.

    Args:
        tokenizer_path: Path to a ``tokenizers`` JSON file. Its truncation and padding settings are ignored.
        block_ids: Maximum number of token ids per block, exceeded only when a single document is longer.
    """
    texts = docs.select(
        "doc_id", F.make_valid_utf8(null_to_empty("text")).alias("text")
    )
    sort_keys = ["doc_id", F.xxhash64("text")]
    # The row id lets range partitioning split large groups of identical rows, which avoids skew.
    with_row_id = texts.withColumn("row", F.monotonically_increasing_id())
    sorted_df = (
        with_row_id.repartitionByRange(*sort_keys, "row")
        .sortWithinPartitions(*sort_keys)
        .drop("row")
    )
    id_type = docs.select("doc_id").dtypes[0][1]
    schema = f"offset bigint, size bigint, doc_ids array<{id_type}>, lengths array<bigint>, block binary"
    blocks = sorted_df.mapInArrow(
        partial(_encode_blocks, read_tokenizer(tokenizer_path), end_id, block_ids),
        schema,
    )
    blocks.select(F.spark_partition_id().alias("part"), "*").write.options(
        **_CONTAINER_OPTIONS
    ).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document: ``doc_id``, stream offset ``start``, ``n_tokens`` and little-endian uint32 ``ids``.

    Token ids are never shuffled. A checksum mismatch in any block fails the job.
    """
    blocks = spark.read.parquet(path)
    # The unpartitioned window is safe here: its input has only one row per file.
    part_offset = (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias(
        "earlier"
    )
    offsets = (
        blocks.groupBy("part")
        .agg(F.sum("size").alias("size"))
        .select("part", part_offset)
    )
    joined = enrich(blocks, offsets, ["part"]).selectExpr(
        "earlier + offset AS start", "doc_ids", "lengths", "block"
    )
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return joined.mapInArrow(
        _decode_blocks, f"doc_id {id_type}, start bigint, n_tokens bigint, ids binary"
    )


def _encode_blocks(
    tokenizer: str, end_id: int, block_ids: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for documents in _group_into_blocks(
        _tokenize(batches, _build_text_encoder(tokenizer), end_id), block_ids
    ):
        ids, doc_offsets = flatten(documents["ids"])
        doc_ids = pa.ListArray.from_arrays([0, len(documents)], documents["doc_id"])
        columns = [
            [offset],
            [len(ids)],
            doc_ids,
            [np.diff(doc_offsets)],
            [encode_block(ids)],
        ]
        yield pa.record_batch(
            columns, names=["offset", "size", "doc_ids", "lengths", "block"]
        )
        offset += len(ids)


def _build_text_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.ListArray]:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not splits_at_words(json.loads(tokenizer_json)):
        return lambda texts: pa.array(
            [_encode_with_tokenizer(tokenizer, text) for text in texts.to_pylist()],
            ID_LIST_TYPE,
        )

    model_tokenize = tokenizer.model.tokenize
    alphabet = byte_level_alphabet()
    has_alpha_added_token = any(
        token.content.isalpha()
        for token in tokenizer.get_added_tokens_decoder().values()
    )

    def encode_word(word: str) -> list[int]:
        if has_alpha_added_token or not is_single_pretoken(word):
            return _encode_with_tokenizer(tokenizer, word)
        # Pre-tokenization dominates the library's cost, so pass a single pre-token directly to the model.
        return [
            token.id
            for token in model_tokenize(
                word.encode().decode("latin-1").translate(alphabet)
            )
        ]

    return WordEncoder(partial(map, encode_word))


def _encode_with_tokenizer(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _tokenize(
    batches: Iterator[pa.RecordBatch],
    encode: Callable[[pa.Array], pa.ListArray],
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for bounds in slice_bounds(batch["text"], SLICE_BYTES):
            ids, offsets = flatten(encode(batch["text"][bounds]))
            with_eos = pa.ListArray.from_arrays(
                offsets + np.arange(len(offsets)), np.insert(ids, offsets[1:], end_id)
            )
            yield pa.record_batch(
                [batch["doc_id"][bounds], with_eos], names=["doc_id", "ids"]
            )


def _group_into_blocks(
    batches: Iterator[pa.RecordBatch], block_ids: int
) -> Iterator[pa.RecordBatch]:
    buffer, token_count = [], 0
    for batch in batches:
        buffer.append(batch)
        token_count += len(batch["ids"].values)
        if token_count > block_ids:
            buffer = [pa.concat_batches(buffer)]
            *full_blocks, remainder = (
                buffer[0][bounds]
                for bounds in slice_bounds(buffer[0]["ids"], block_ids)
            )
            yield from full_blocks
            buffer, token_count = [remainder], len(remainder["ids"].flatten())
    if buffer:
        yield pa.concat_batches(buffer)


def _decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, lengths, block in zip(*batch.columns):
            doc_offsets = np.concatenate([[0], np.cumsum(lengths.values.to_numpy())])
            ids = decode_block(block.as_py())
            packed = split_bytes(ids.view(np.uint8), ids.itemsize * doc_offsets).cast(
                pa.binary()
            )
            columns = [
                doc_ids.values,
                start.as_py() + doc_offsets[:-1],
                lengths.values,
                packed,
            ]
            yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids"])
