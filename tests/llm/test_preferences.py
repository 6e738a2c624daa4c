"""Prompts, completions and masks match a turn-by-turn reference implementation. All chat turns are synthetic."""

import os
import random
from itertools import groupby

import pytest

from aerostrata.llm.preferences import ChatTemplate, format_preferences
from tests.llm.samples import assert_no_python_udfs, table, with_conflicting_columns

TEMPLATE = ChatTemplate("<", ">", ";")


def run_format_preferences(spark, chosen, rejected, **options):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return format_preferences(
        *(
            with_conflicting_columns(table(spark, rows, schema))
            for rows in (chosen, rejected)
        ),
        **options,
    )


def get_conversation_turns(rows, conv_id):
    conversation_rows = [row[1:] for row in rows if row[0] == conv_id]
    turns = {
        (-1 if turn is None else turn, role or "unknown", text or "")
        for turn, role, text in conversation_rows
    }
    return [turn[1:] for turn in sorted(turns)]


def reference_format_preferences(chosen, rejected):
    prefix_length = len(os.path.commonprefix([chosen, rejected]))
    segments = (
        chosen[:prefix_length],
        chosen[prefix_length:],
        rejected[prefix_length:],
    )
    target_texts = [
        [text + ";" for role, text in turns if role == "assistant"]
        for turns in segments[1:]
    ]
    status = (
        "identical"
        if chosen == rejected
        else "ok" if all(target_texts) else "unanswered"
    )
    return (
        {status},
        prefix_length,
        ["".join(f"<{role}>{text};" for role, text in turns) for turns in segments],
        target_texts,
    )


def merge_parts(parts):
    sides = ("chosen", "rejected")
    texts = ["".join(part[name] for part in parts) for name in ("prompt", *sides)]
    target_texts = [
        [part[side][start:end] for part in parts for start, end in part[f"{side}_mask"]]
        for side in sides
    ]
    return (
        {part.status for part in parts},
        sum(part.prompt_turns for part in parts),
        texts,
        target_texts,
    )


def test_formats_example_preference_pair(spark):
    prompt_turns = [(7, 0, "system", "Be brief."), (7, 1, "user", "2+2?")]
    chosen = [*prompt_turns, (7, 2, "assistant", "4")]
    rejected = [
        *prompt_turns,
        (7, 2, "assistant", "5"),
        (7, 3, "user", "No"),
        (7, 4, "assistant", "4"),
    ]
    result = run_format_preferences(spark, chosen, rejected)
    assert [row.asDict() for row in result.collect()] == [
        {
            "conv_id": 7,
            "part": 0,
            "status": "ok",
            "prompt_turns": 2,
            "prompt": "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\n2+2?<|im_end|>\n",
            "chosen": "<|im_start|>assistant\n4<|im_end|>\n",
            "rejected": "<|im_start|>assistant\n5<|im_end|>\n<|im_start|>user\nNo<|im_end|>\n"
            "<|im_start|>assistant\n4<|im_end|>\n",
            "chosen_mask": [(22, 34)],
            "rejected_mask": [(22, 34), (86, 98)],
        }
    ]
    assert_no_python_udfs(result)


@pytest.mark.parametrize("part_turns", [1024, 4])
def test_edge_case_pairs_match_reference_with_and_without_splitting(spark, part_turns):
    rng, chosen, rejected = random.Random(0), [], []
    roles = ["user", "assistant", "assistant", None]
    texts = ["a", "b", "", None, "\N{GRINNING FACE}é;<"]
    for conv_id in [None, *range(150)]:
        for turn in rng.choices([None, *range(40)], k=rng.choice([0, 1, 2, 5, 30])):
            row = (conv_id, turn, rng.choice(roles), rng.choice(texts))
            chosen += [row] * rng.choice([0, *[1] * 12, 2])
            rejected += [
                row if rng.random() < 0.9 else (*row[:3], "other")
            ] * rng.choice([0, *[1] * 12, 2])
    chosen += [
        (200, 0, "user", "long " * 100_000),
        (200, 1, "assistant", "only one side"),
    ]
    rows = run_format_preferences(
        spark, chosen, rejected, template=TEMPLATE, part_turns=part_turns
    ).collect()
    pairs = groupby(
        sorted(rows, key=lambda row: (str(row.conv_id), row.part)),
        lambda row: row.conv_id,
    )
    expected = {
        n: reference_format_preferences(
            get_conversation_turns(chosen, n), get_conversation_turns(rejected, n)
        )
        for n in {row[0] for row in chosen + rejected}
    }
    assert {conv_id: merge_parts(list(parts)) for conv_id, parts in pairs} == expected
    assert len({row.status for row in rows}) == 3 and (len(rows) > len(expected)) == (
        part_turns == 4
    )


def test_handles_empty_input(spark):
    assert run_format_preferences(spark, [], []).collect() == []
