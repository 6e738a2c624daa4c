"""Idempotent end-to-end pipeline from landing files to the gold layer."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from aerostrata.operators.frames import literal_rows, union_all
from aerostrata.plans import bronze, gold, incremental, layout, silver
from aerostrata.plans.feeds import ALL_FEEDS, FLIGHT_EVENTS
from aerostrata.plans.reconciliation import reconcile_stored
from aerostrata.sources.tables import Lakehouse

logger = logging.getLogger(__name__)

# The table used to count flight events in each layer.
_FLIGHT_TABLES = {
    "bronze": FLIGHT_EVENTS.table,
    "silver": layout.FLIGHT_EVENTS_CLEAN,
    "gold": layout.FLIGHT_DELAY_FEATURES,
}

_RUN_COLUMNS = "run_number int, stage string, outcome string, flight_rows bigint, error string, ended_at timestamp"


class StageFailedError(RuntimeError):
    """Raised when a refresh stage fails. The original exception is chained as the cause."""

    def __init__(self, run_number: int, stage: str):
        super().__init__(
            f"stage {stage} failed in run {run_number}; later stages were skipped"
        )
        self.run_number = run_number
        self.stage = stage


def refresh(lake: Lakehouse, landing_root: str, merge: bool = False) -> Row:
    """Ingest new files into bronze, update silver and gold, and return the flight count reconciliation.

    To recover from a failure, call this function again.

    Args:
        lake: The lakehouse to refresh.
        landing_root: The root directory of the feeds' landing files.
        merge: Merge new loads into silver instead of rebuilding it from all of bronze. This produces the same rows
            with far less I/O; a full rebuild is only needed when the cleaning rules change.

    Raises:
        StageFailedError: If a stage fails. Every stage's outcome is recorded in the monitoring layer first.
    """
    results = _run_stages(
        lake,
        {
            "bronze": lambda: bronze.ingest(lake, landing_root),
            "silver": lambda: (
                incremental.merge_new_loads(lake) if merge else silver.rebuild(lake)
            ),
            "gold": lambda: gold.rebuild(lake),
        },
    )
    reconciliation = _reconcile_layers(lake, valid_rows=results["silver"])
    if not is_reconciled(reconciliation):
        logger.warning(
            "Flight counts differ between the layers of %s: %s",
            lake.root,
            reconciliation.asDict(),
        )
    return reconciliation


def is_reconciled(reconciliation: Row) -> bool:
    """Return whether the flight event counts reconcile across all layers."""
    return (
        reconciliation.silver_balanced
        and reconciliation.summary_balanced
        and reconciliation.features_balanced
    )


def run_history(lake: Lakehouse) -> DataFrame:
    """Return the stage outcomes of every run, with the layer's flight row count for each successful stage."""
    return lake.table(layout.WORKFLOW_RUNS).read()


def stored_tables(lake: Lakehouse) -> DataFrame:
    """Return the layer, name and row count of the fifteen data tables written by a refresh."""
    specs = (
        *(feed.table for feed in ALL_FEEDS),
        *layout.SILVER_TABLES,
        *layout.GOLD_TABLES,
    )
    return union_all(
        lake.table(spec)
        .read()
        .agg(
            F.lit(spec.layer).alias("layer"),
            F.lit(spec.name).alias("table_name"),
            F.count("*").alias("row_count"),
        )
        for spec in specs
    )


def _reconcile_layers(lake: Lakehouse, valid_rows: int | None) -> Row:
    """Reconcile using the valid row count observed during a rebuild, revalidating bronze only on a mismatch.

    Tasks retried after an executor is lost can double-count their rows.
    """
    result = reconcile_stored(lake, valid_rows).first()
    return (
        result
        if result.silver_balanced or valid_rows is None
        else reconcile_stored(lake).first()
    )


def _run_stages(
    lake: Lakehouse, stages: Mapping[str, Callable[[], int | None]]
) -> dict[str, int | None]:
    """Run the stages in order, stopping at the first failure. Record every outcome and return the results."""
    runs_table = lake.table(layout.WORKFLOW_RUNS)
    last_run_number = (
        runs_table.read().agg(F.max("run_number")).first()[0]
        if runs_table.exists()
        else None
    )
    run_number = (last_run_number or 0) + 1
    outcomes = dict.fromkeys(stages, ("SKIPPED", None, None, None))
    results = {}
    try:
        for stage, run_stage in stages.items():
            results[stage] = run_stage()
            flight_row_count = lake.table(_FLIGHT_TABLES[stage]).read().count()
            outcomes[stage] = (
                "SUCCEEDED",
                flight_row_count,
                None,
                datetime.now(timezone.utc),
            )
            logger.info(
                "Run %d: %s holds %d flight rows", run_number, stage, flight_row_count
            )
    except Exception as error:
        outcomes[stage] = (
            "FAILED",
            None,
            f"{type(error).__name__}: {error}",
            datetime.now(timezone.utc),
        )
        raise StageFailedError(run_number, stage) from error
    finally:
        rows = [(run_number, name, *outcome) for name, outcome in outcomes.items()]
        runs_table.append(literal_rows(lake.spark, rows, _RUN_COLUMNS))
    return results
