"""From raw documents to token ids: identify languages, deduplicate, decontaminate, replace personal data, tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes the full output
of the previous stage. Every stage except the last preserves its input columns.

The CLI takes a corpus directory and an output directory, and resumes from where a previous run stopped.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.llm import bpe, decontamination, language, simhash, surrogates
from aerostrata.llm.corpus import (
    configure_text_session,
    null_to_empty,
    read_table,
    unused_column_prefix,
    with_struct_fields,
)
from aerostrata.llm.queries import get_surrogate_key, train_language_model
from aerostrata.llm.stages import run_stages
from aerostrata.session import build_session, new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop texts that match no known language.

    Null texts and texts without letters are always dropped. A missing label does not exclude a document, so if there
    are no labels to train on, all other texts are retained.
    """
    configure_text_session(spark)
    model = train_language_model(docs)
    return (
        language.filter_by_language_score(docs, model)
        if model.trees
        else docs.filter(F.col("text").rlike(language.LETTER))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop SimHash near duplicates, including identical rows, keeping one row with the lowest ID per group."""
    configure_text_session(spark)
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Documents without words are retained."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogates and recompute ``n_chars`` for modified texts. No rows are dropped."""
    configure_text_session(spark)
    entities_col = unused_column_prefix(docs, "_entities")
    pseudonymized_df = surrogates.replace_entities(
        docs, get_surrogate_key(spark), into=entities_col
    )
    if "n_chars" in docs.columns:
        n_chars = F.when(F.size(entities_col) > 0, F.length("text")).otherwise(
            F.col("n_chars")
        )
        pseudonymized_df = pseudonymized_df.withColumn("n_chars", n_chars)
    return pseudonymized_df.drop(entities_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``token_ids``, ``n_tokens`` and whether the IDs decode to the original text.

    Null and empty texts have no tokens.
    """
    configure_text_session(spark)
    return with_struct_fields(
        docs.select("doc_id", "text"), bpe.round_trip("text", bpe.Vocabulary())
    ).select(
        "doc_id",
        F.col("ids").alias("token_ids"),
        F.size("ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded") == null_to_empty("text")).alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii_surrogates", replace_personal_data),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is written to shared storage and read by the next."""
    *_, final_path = run_stages(
        spark, STAGES, sf_dir, new_scratch_path(spark, "corpus")
    ).values()
    return spark.read.parquet(final_path)


def main(argv: Sequence[str] | None = None) -> None:
    """Write each stage's result under the output directory and print its row count and path."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output",
        help="a new folder, or that of an interrupted run over the same corpus",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    for name, path in run_stages(spark, STAGES, args.corpus, args.output).items():
        print(f"{name}: {spark.read.parquet(path).count()} rows in {path}")


if __name__ == "__main__":
    main()
