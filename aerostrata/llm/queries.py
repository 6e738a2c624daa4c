"""Queries that run the operators with production parameters on the tables of a corpus directory.

Each job takes ``(spark, location)`` and returns a DataFrame. The directory contains ``documents``, ``pages``,
``benchmark`` and ``embeddings`` as ``<table>.parquet``.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.llm import (
    bpe,
    decontamination,
    embeddings,
    language,
    sharding,
    simhash,
    surrogates,
    token_files,
    urls,
)
from aerostrata.llm.corpus import null_to_empty, read_table, with_struct_fields
from aerostrata.operators.frames import literal_rows
from aerostrata.session import new_scratch_path

SHARDS = 16
SURROGATE_KEY_SETTING = "spark.aerostrata.surrogateSecret"
DEMO_SURROGATE_KEY = "a public key for trial runs"

# Each rule is (host, path, verdict).
URL_RULES = [
    ("net", "/", urls.BLOCK),
    ("example.net", "/en/", urls.ALLOW),
    ("example.com", "/de/", urls.BLOCK),
    ("org", "/fr/", urls.ALLOW),
]


def pii_surrogates(spark: SparkSession, location: str) -> DataFrame:
    """Replace PII in each document's text with surrogates and list the surrogates used."""
    pseudonymized = surrogates.replace_entities(
        read_table(spark, location, "documents"), get_surrogate_key(spark)
    )
    return pseudonymized.select(
        "doc_id", "text", _array_size("entities").alias("n_entities"), "entities"
    )


def balanced_shards(spark: SparkSession, location: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards balanced by byte size, keeping identical texts adjacent."""
    text_bytes = null_to_empty("text").cast("binary")
    doc_sizes = read_table(spark, location, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )
    assigned = sharding.assign_shards(
        doc_sizes, SHARDS, F.col("text_hash"), F.col("doc_id"), F.col("size")
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def language_id(spark: SparkSession, location: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training to measure accuracy."""
    docs = read_table(spark, location, "documents")
    predictions = language.identify_languages(docs, train_language_model(docs))
    return predictions.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        "bits_per_byte",
    )


def url_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Allow or block each page by its longest matching URL rule, falling back to the character models."""
    rules = literal_rows(spark, URL_RULES, "host string, path string, verdict string")
    verdicts = urls.filter_urls(read_table(spark, location, "pages"), rules)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "allow_probability"
    )


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Count the words in each document that overlap benchmark passages and summarize the matching items."""
    docs = read_table(spark, location, "documents")
    benchmark = read_table(spark, location, "benchmark")
    return decontamination.measure_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        _array_digest("item_ids").alias("items_sha256"),
        "contaminated",
    )


def token_file_index(spark: SparkSession, location: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, length and checksum."""
    output_path = new_scratch_path(spark, "tokens") + "/blocks"
    token_files.write_token_files(read_table(spark, location, "documents"), output_path)
    stored = token_files.read_token_files(spark, output_path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def embedding_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Group vectors with cosine similarity >= 0.9 and return each one's link count, component and keep flag."""
    grouped = embeddings.group_similar_vectors(
        read_table(spark, location, "embeddings")
    )
    return grouped.select("vec_id", "n_links", "component_id", "kept", "recall")


def simhash_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's fingerprint and near-duplicate group, using a maximum Hamming distance of 4."""
    grouped = simhash.group_near_duplicates(read_table(spark, location, "documents"))
    return grouped.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def bpe_round_trip(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_table(spark, location, "documents").select("doc_id", "text")
    return with_struct_fields(docs, bpe.round_trip("text", bpe.Vocabulary())).select(
        "doc_id",
        _array_size("ids").alias("n_tokens"),
        _array_digest("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def train_language_model(docs: DataFrame) -> language.LanguageModel:
    """Train a language identification model on the documents that are not held out."""
    return language.train(docs.filter(~_is_held_out()))


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the surrogate secret from the session config. If it is unset, warn and use the public demo key."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        warnings.warn(
            f"{SURROGATE_KEY_SETTING} is not set, so surrogates are drawn with a public key",
            stacklevel=2,
        )
    return key or DEMO_SURROGATE_KEY


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _array_size(column_name: str) -> Column:
    return F.size(column_name).cast("bigint")


def _array_digest(column_name: str) -> Column:
    return F.sha2(F.array_join(F.col(column_name).cast("array<string>"), ","), 256)
