"""Each pipeline stage is applied and clean documents pass through unchanged. All texts are synthetic."""

import pytest

import corpus_pipeline
from aerostrata.llm.queries import SURROGATE_KEY_SETTING
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    generate_text,
    table,
    with_conflicting_columns,
)

ITEM = generate_text(99, 30)
ADDRESS = "kalo.7@mail.example.com"
CLEAN_DOCUMENTS = [(number, generate_text(number, 300)) for number in range(12)] + [
    (None, generate_text(50, 40_000))
]
PII_DOCUMENT = (20, f"{generate_text(20, 200)} {ADDRESS} or Elizabeth Kalomi")
REJECTED_DOCUMENTS = [
    (30, None),
    (31, ""),
    (32, "12 34"),
    CLEAN_DOCUMENTS[0],
    (33, CLEAN_DOCUMENTS[1][1] + " ka"),
    (34, f"{generate_text(34, 100)} {ITEM}"),
]


@pytest.fixture
def corpus(spark, tmp_path, override):
    override({SURROGATE_KEY_SETTING: "key"})

    def write_corpus(texts):
        rows = [
            (doc_id, text, None if doc_id == 2 else "aa", None, len(text or ""))
            for doc_id, text in texts
        ]
        docs = table(
            spark,
            rows,
            "doc_id bigint, text string, lang string, source string, n_chars bigint",
        )
        with_conflicting_columns(docs).write.parquet(f"{tmp_path}/documents.parquet")
        table(spark, [(1, ITEM)], "item_id bigint, text string").write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write_corpus


def test_pipeline_applies_every_stage(spark, corpus, tokenizer, monkeypatch):
    stage_inputs = []

    def capture_input(stage):
        return lambda session, docs, folder: stage_inputs.append(docs) or stage(
            session, docs, folder
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    rows = corpus_pipeline.run(
        spark, corpus([*CLEAN_DOCUMENTS, PII_DOCUMENT, *REJECTED_DOCUMENTS])
    ).collect()
    assert [docs.count() for docs in stage_inputs] == [20, 17, 15, 14, 14] and len(
        rows
    ) == 14
    assert all(docs.dtypes == stage_inputs[0].dtypes for docs in stage_inputs)
    assert stage_inputs[-1].filter("n_chars != length(text)").count() == 0
    assert_conflicting_columns_preserved(stage_inputs[-1].collect())

    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in rows)
    texts = {row.doc_id: tokenizer.decode(row.token_ids) for row in rows}
    pseudonymized_text = texts.pop(20)
    assert texts == dict(CLEAN_DOCUMENTS)
    assert (
        pseudonymized_text.startswith(generate_text(20, 200))
        and "@" in pseudonymized_text
    )
    assert not any(
        value in pseudonymized_text for value in (ADDRESS, "Elizabeth", "Kalomi")
    )


def test_language_filter_keeps_valid_text_in_unlabelled_corpus(spark):
    rows = [(1, generate_text(1, 20), None), (2, "12 34", None), (3, None, None)]
    docs = table(spark, rows, "doc_id bigint, text string, lang string")
    assert corpus_pipeline.keep_known_languages(spark, docs, "").collect() == rows[:1]


def test_main_prints_row_count_and_path_per_stage(
    corpus, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:1])
    corpus_pipeline.main(
        [corpus([*CLEAN_DOCUMENTS[:6], (30, None)]), f"{tmp_path}/output"]
    )
    assert (
        capsys.readouterr().out
        == f"language_id: 6 rows in file:{tmp_path}/output/language_id/attempt_1\n"
    )


def test_handles_empty_corpus(spark, corpus):
    assert corpus_pipeline.run(spark, corpus([])).collect() == []
