"""Store versioned models and their held-out metrics in the lakehouse."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.ml import PipelineModel

from aerostrata.operators.frames import literal_rows
from aerostrata.sources import files
from aerostrata.sources.tables import Lakehouse, TableSpec

logger = logging.getLogger(__name__)

MODEL_QUALITY = TableSpec(
    "monitoring", "model_quality", "Held-out figures of every saved model version"
)


def save(
    lake: Lakehouse,
    name: str,
    model: PipelineModel,
    quality: Mapping[str, float | None],
) -> None:
    """Save a new version of the model ``name`` and its ``quality`` metrics, then mark it as the latest."""
    version = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
    model.save(f"{_folder(lake, name)}/{version}")
    metric_rows = [(name, version, metric, value) for metric, value in quality.items()]
    schema = "model string, version string, metric string, value double"
    lake.table(MODEL_QUALITY).append(literal_rows(lake.spark, metric_rows, schema))
    files.write_text(lake.spark, f"{_folder(lake, name)}/latest", version)
    logger.info("Saved %s version %s: %s", name, version, dict(quality))


def load(lake: Lakehouse, name: str) -> PipelineModel:
    """Load the latest version of the model ``name``, including its preprocessing stages."""
    version = latest_version(lake, name)
    if not version:
        raise LookupError(f"no model {name} has been saved in {lake.root}")
    return PipelineModel.load(f"{_folder(lake, name)}/{version}")


def latest_version(lake: Lakehouse, name: str) -> str | None:
    """Return the latest saved version of the model ``name``, or ``None`` if it has never been saved."""
    return files.read_text(lake.spark, f"{_folder(lake, name)}/latest") or None


def _folder(lake: Lakehouse, name: str) -> str:
    return f"{lake.root}/models/{name}"
