"""Format pairs of conversations for preference training.

The common prefix of a chosen and a rejected conversation is rendered once, as the prompt. The remaining turns of each
form its completion, with a loss mask that covers the assistant's text and end-of-turn marker but excludes role
headers and turns from other roles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostrata.llm.corpus import null_to_empty
from aerostrata.operators import ordered
from aerostrata.operators.frames import union_with_labels
from aerostrata.operators.joins import KeySet, enrich
from aerostrata.operators.materialize import checkpoint, checkpoint_and_measure

SIDES = CHOSEN, REJECTED = "chosen", "rejected"
UNKNOWN_ROLE = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``before_role``, the role, ``before_text``, the text and ``after_text``."""

    before_role: str = "<|im_start|>"
    before_text: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        return F.array_join(
            F.transform(
                turns, lambda turn: F.concat(self._header(turn), self._body(turn))
            ),
            "",
        )

    def mask(self, turns: Column) -> Column:
        """Return the rendered text's loss mask spans: zero-based ``start`` and exclusive ``end``, in code points."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["written"] + F.length(self._header(turn))
            end = start + F.length(self._body(turn))
            extended_spans = F.array_append(
                acc["spans"], F.struct(start.alias("start"), end.alias("end"))
            )
            spans = F.when(turn["role"] == self.trained_role, extended_spans).otherwise(
                acc["spans"]
            )
            return F.struct(end.alias("written"), spans.alias("spans"))

        initial = F.struct(F.lit(0), F.array()).cast(
            "struct<written: int, spans: array<struct<start: int, end: int>>>"
        )
        return F.aggregate(turns, initial, accumulate_spans)["spans"]

    def _header(self, turn: Column) -> Column:
        return F.concat(F.lit(self.before_role), turn["role"], F.lit(self.before_text))

    def _body(self, turn: Column) -> Column:
        return F.concat(turn["text"], F.lit(self.after_text))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 1024,
) -> DataFrame:
    """Pair two tables of ``conv_id``, ``turn``, ``role`` and ``text`` by ``conv_id``; other columns are ignored.

    Each pair yields ``prompt_turns``, ``prompt``, ``chosen``, ``rejected``, ``chosen_mask`` and ``rejected_mask``. Its
    ``status`` is ``ok``, ``identical`` if both sides are equal, or ``unanswered`` if a side is missing or has no
    ``trained_role`` turn after the prompt. A pair is one row, ``part`` 0, unless a side exceeds ``part_turns`` turns.
    It is then split into several parts, whose prompts and completions concatenate to the full text.

    Turns are ordered by ``turn`` (nulls first), then by role and text, and are compared by role and text only.
    Rows are deduplicated, null text is treated as empty, a null role becomes ``unknown``, and null ids form one pair.
    """
    # Wrap the id in a struct to make grouping and joins null-safe.
    fields = (
        F.struct("conv_id"),
        "turn",
        F.coalesce("role", F.lit(UNKNOWN_ROLE)),
        null_to_empty("text"),
    )
    tables = (
        df.select(*fields).toDF("pair", "turn", "role", "text")
        for df in (chosen, rejected)
    )
    turns = union_with_labels(dict(zip(SIDES, tables)), "side")
    long_keys, long_count = checkpoint_and_measure(
        turns.groupBy("pair").count().filter(F.col("count") > part_turns), F.count("*")
    )
    long_pairs = KeySet(long_keys, ["pair"])
    short_pair_turns = long_pairs.exclude(turns) if long_count else turns
    parts = _compare_turns(
        short_pair_turns.withColumn("before", F.lit(0).cast("bigint")), template
    )
    if long_count:
        parts = parts.unionByName(
            _compare_turns_in_chunks(long_pairs.keep(turns), template, part_turns)
        )

    prefix_length = F.least(
        F.greatest(F.col("fork") - F.col("before"), F.lit(0)), F.size(CHOSEN)
    ).cast("int")
    parts = parts.withColumn(
        "prompt_turns",
        F.when(F.isnull("fork"), F.size(CHOSEN)).otherwise(prefix_length),
    )
    completions = {
        side: F.slice(side, F.col("prompt_turns") + 1, F.size(side)) for side in SIDES
    }
    is_answered = (F.col(f"last_{CHOSEN}") >= F.col("fork")) & (
        F.col(f"last_{REJECTED}") >= F.col("fork")
    )
    return parts.select(
        "pair.conv_id",
        F.floor(F.col("before") / part_turns).alias("part"),
        F.when(F.isnull("fork"), "identical")
        .when(is_answered, "ok")
        .otherwise("unanswered")
        .alias("status"),
        "prompt_turns",
        template.render(F.slice(CHOSEN, 1, F.col("prompt_turns"))).alias("prompt"),
        *(template.render(completions[side]).alias(side) for side in SIDES),
        *(template.mask(completions[side]).alias(f"{side}_mask") for side in SIDES),
    )


def _compare_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Collect and compare the chosen and rejected turns of each part, which starts at turn offset ``before``.

    ``fork`` is the first position in the conversation at which the part's sides differ, and ``last_<side>`` is the
    position of that side's last ``trained_role`` turn in the part. Each is null if no such position exists.
    """

    def collect_turns(side: str) -> Column:
        side_turn = F.when(
            F.col("side") == side,
            F.struct("turn", F.struct("role", "text").alias("said")),
        )
        return F.sort_array(F.collect_set(side_turn))["said"].alias(side)

    def get_positions(flags: Column) -> Column:
        return F.transform(flags, lambda flag, idx: F.when(flag, F.col("before") + idx))

    differs = F.zip_with(CHOSEN, REJECTED, lambda left, right: ~left.eqNullSafe(right))
    is_trained = {
        side: F.transform(side, lambda turn: turn["role"] == template.trained_role)
        for side in SIDES
    }
    parts = turns.groupBy("pair", "before").agg(*map(collect_turns, SIDES))
    last_trained = {
        f"last_{side}": F.array_max(get_positions(is_trained[side])) for side in SIDES
    }
    return parts.withColumns(
        {"fork": F.array_min(get_positions(differs)), **last_trained}
    )


def _compare_turns_in_chunks(
    turns: DataFrame, template: ChatTemplate, part_turns: int
) -> DataFrame:
    """Apply :func:`_compare_turns` in chunks to pairs of any length, then aggregate positions across each pair."""
    numbered = ordered.scan(
        turns.distinct(),
        ["pair", "side"],
        ["turn", "role", "text"],
        number=ordered.row_number(),
    )
    parts = checkpoint(
        _compare_turns(
            numbered.withColumn(
                "before", F.expr(f"number - 1 - (number - 1) % {part_turns}")
            ),
            template,
        )
    )
    last_trained = [F.max(f"last_{side}").alias(f"last_{side}") for side in SIDES]
    pair_positions = parts.groupBy("pair").agg(
        F.min("fork").alias("fork"), *last_trained
    )
    return enrich(
        parts.select("pair", "before", *SIDES), pair_positions, ["pair"], "inner"
    )
