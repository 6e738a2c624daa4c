"""Run a pipeline of corpus stages, checkpointing each one so that a rerun resumes at the stage that failed."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from aerostrata.llm.corpus import read_table
from aerostrata.sources import files

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Completion marker file. It is written last and records the stage's input path.
_SOURCE_MARKER = "_made_from"


def run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], location: str, output: str
) -> dict[str, str]:
    """Run ``stages`` in order on the ``documents`` table in ``location`` and return each stage's Parquet output path.

    Stages that have already completed for the same input path are skipped, so use a new ``output`` after changing
    the tables or parameters. Each attempt writes to its own subdirectory, and nothing is deleted.
    """
    docs = read_table(spark, location, "documents")
    input_path = files.qualify_path(spark, location)
    output_paths = {}
    for name, stage in stages:
        attempt_path = _resolve_attempt_folder(
            spark, f"{files.qualify_path(spark, output)}/{name}", input_path
        )
        if not files.exists(spark, attempt_path):
            stage(spark, docs, location).write.parquet(attempt_path)
            files.write_text(spark, f"{attempt_path}/{_SOURCE_MARKER}", input_path)
        docs, input_path, output_paths[name] = (
            spark.read.parquet(attempt_path),
            attempt_path,
            attempt_path,
        )
    return output_paths


def _resolve_attempt_folder(
    spark: SparkSession, stage_path: str, input_path: str
) -> str:
    """Return the path of the completed attempt for ``input_path``, or an unused path if there is none."""
    for attempt in count(1):
        path = f"{stage_path}/attempt_{attempt}"
        if (
            not files.exists(spark, path)
            or files.read_text(spark, f"{path}/{_SOURCE_MARKER}") == input_path
        ):
            return path
