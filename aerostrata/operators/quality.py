"""Standardize, validate and deduplicate a feed from a single declarative spec."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostrata.operators.dedup import greatest_per_key
from aerostrata.sources.json_lines import recover_parsed_records


@dataclass(frozen=True)
class ValidationRule:
    """A SQL ``condition`` that valid rows satisfy, and the ``label`` given to rows that fail it."""

    label: str
    condition: str


@dataclass(frozen=True)
class FeedCleaner:
    """The standardization, validation and deduplication rules for one feed.

    Attributes:
        columns: The output columns in order, each with the function that standardizes its raw value.
        rules: Checked in order on standardized values. A condition that evaluates to null counts as failed.
        key: The column that identifies a record.
        recency: The leading sort columns used to choose between duplicates.
        carried: Passthrough columns, such as lineage, that are kept unchanged if present in the input.
    """

    columns: Mapping[str, Callable[[Column], Column]]
    rules: Sequence[ValidationRule]
    key: str
    recency: Sequence[str] = ()
    carried: Sequence[str] = ()

    def precedence(self, *leading: str) -> list[str]:
        """Return a total order on standardized rows: ``leading`` (``recency`` by default), then all other columns."""
        sort_prefix = leading or tuple(self.recency)
        return [
            *sort_prefix,
            *(name for name in self.columns if name not in sort_prefix),
        ]

    def standardize(self, raw_df: DataFrame, *extra_columns: str) -> DataFrame:
        """Cast and normalize every row, also passing through ``extra_columns``."""
        return recover_parsed_records(raw_df, self.columns).select(
            *self._standardized_columns, *self._carried_by(raw_df), *extra_columns
        )

    def violation(self) -> Column:
        """Return the label of the first rule that a standardized row fails; null for a valid row."""
        label = F.lit(None).cast("string")
        for rule in reversed(self.rules):
            label = F.when(F.expr(rule.condition), label).otherwise(rule.label)
        return label

    def is_valid(self) -> Column:
        """Return a predicate that is true if a standardized row passes every rule; false or null otherwise."""
        return F.expr(
            " AND ".join(f"({rule.condition})" for rule in self.rules) or "true"
        )

    def valid(self, raw_df: DataFrame) -> DataFrame:
        """Return the standardized rows that pass every rule, including duplicates."""
        return self.standardize(raw_df).filter(self.is_valid())

    def rejected(
        self, raw_df: DataFrame, label_column: str, *extra_columns: str
    ) -> DataFrame:
        """Return all rows that :meth:`valid` filters out, labelled with the first rule they fail."""
        labelled_df = self.standardize(raw_df, *extra_columns).withColumn(
            label_column, self.violation()
        )
        return labelled_df.filter(F.col(label_column).isNotNull())

    def deduplicate(self, rows: DataFrame) -> DataFrame:
        """Keep one row per key. The result depends only on values, never on arrival order or partitioning."""
        return greatest_per_key(
            rows, [self.key], [*self.precedence(), *self._carried_by(rows)]
        )

    def clean(self, raw_df: DataFrame) -> DataFrame:
        """Validate, then deduplicate, so that an invalid correction never replaces a valid record."""
        return self.deduplicate(self.valid(raw_df))

    @cached_property
    def _standardized_columns(self) -> list[Column]:
        return [parse(F.col(name)).alias(name) for name, parse in self.columns.items()]

    def _carried_by(self, rows: DataFrame) -> list[str]:
        return [name for name in self.carried if name in rows.columns]
