"""A multi-stage pipeline resumes after its last completed stage. All texts are synthetic."""

import pytest
from pyspark.sql import functions as F

from aerostrata.llm.__main__ import main
from aerostrata.llm.stages import run_stages
from tests.llm.samples import make_documents_df


def corpus(spark, folder, texts):
    make_documents_df(spark, texts).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def make_suffix_stage(suffix, calls):
    def append_suffix(spark, docs, input_path):
        calls.append(suffix)
        return docs.withColumn("text", F.concat("text", F.lit(suffix)))

    return suffix, append_suffix


def read_texts(spark, folder):
    return sorted(row.text for row in spark.read.parquet(folder).collect())


def test_rerun_resumes_from_failed_stage(spark, tmp_path):
    input_path = corpus(spark, tmp_path, ["x", "y"])
    output_path = f"{tmp_path}/output"
    calls = []
    stages = [make_suffix_stage(suffix, calls) for suffix in "abc"]
    failing_stage = (
        "b",
        lambda session, docs, folder: docs.withColumn(
            "text", F.raise_error("stopped").cast("string")
        ),
    )
    with pytest.raises(Exception, match="stopped"):
        run_stages(
            spark, [stages[0], failing_stage, stages[2]], input_path, output_path
        )

    results = run_stages(spark, stages, input_path, output_path)
    assert read_texts(spark, results["c"]) == ["xabc", "yabc"] and results[
        "b"
    ].endswith("attempt_2")
    assert run_stages(spark, stages, input_path, output_path) == results and calls == [
        "a",
        "b",
        "c",
    ]


def test_stage_output_is_recomputed_when_input_changes(spark, tmp_path):
    output_path = f"{tmp_path}/output"
    stages = [make_suffix_stage(suffix, []) for suffix in "ab"]
    run_stages(spark, stages, corpus(spark, tmp_path / "first", ["x"]), output_path)
    second_input_path = corpus(spark, tmp_path / "second", ["y"])
    assert read_texts(
        spark, run_stages(spark, stages, second_input_path, output_path)["b"]
    ) == ["yab"]
    assert read_texts(
        spark, run_stages(spark, stages[1:], second_input_path, output_path)["b"]
    ) == ["yb"]


def test_cli_runs_single_operator(spark, tmp_path):
    main(
        [
            "balanced_shards",
            corpus(spark, tmp_path, ["one", None]),
            f"{tmp_path}/shards",
        ]
    )
    assert sorted(
        spark.read.parquet(f"{tmp_path}/shards").select("doc_id", "size").collect()
    ) == [(0, 4), (1, 1)]
