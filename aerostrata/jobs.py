"""Registry of jobs that can be run by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from aerostrata.ml import (
    classifier,
    clustering,
    drift,
    explanation,
    forecast,
    regression,
    tuning,
)
from aerostrata.plans import (
    bronze,
    feeds,
    gold,
    layout,
    maintenance,
    marts,
    reconciliation,
    silver,
    star,
    workflow,
)
from aerostrata.reports import (
    baggage,
    delays,
    fleet,
    flights,
    network,
    passengers,
    quality,
    rotations,
    steps,
    weather,
)
from aerostrata.sources.landing import Feed
from aerostrata.sources.tables import Lakehouse
from aerostrata.streaming import baggage as baggage_streams
from aerostrata.streaming import current, scoring
from aerostrata.streaming import flights as flight_streams

_BATCH_MODULES = (
    *(bronze, silver, gold, star, reconciliation, maintenance),
    *(
        delays,
        flights,
        rotations,
        fleet,
        weather,
        baggage,
        passengers,
        network,
        quality,
        steps,
    ),
    *(classifier, regression, forecast, clustering, tuning, explanation, drift),
)


def _is_batch_job(member: object) -> bool:
    """Check whether ``member`` is a public function whose first two parameters are ``spark`` and ``location``."""
    is_public = inspect.isfunction(member) and not member.__name__.startswith("_")
    return is_public and list(inspect.signature(member).parameters)[:2] == [
        "spark",
        "location",
    ]


def _with_bronze_sources(
    job: Callable[..., DataStreamWriter], *sources: Feed
) -> Callable[[Lakehouse], DataStreamWriter]:
    """Wrap ``job`` so that it receives the bronze tables of ``sources`` as streaming DataFrames."""

    def wrapper(lake: Lakehouse) -> DataStreamWriter:
        return job(*(lake.table(feed.table).read_stream() for feed in sources), lake)

    wrapper.__doc__ = job.__doc__
    return wrapper


def _score_refined_reports(lake: Lakehouse) -> DataStreamWriter:
    """Score flight events from the refinement stream, using a weather snapshot taken at job start."""
    events_df = lake.table(flight_streams.CLEAN_EVENTS).read_stream()
    routes_df = lake.table(feeds.ROUTES.table).read()
    weather_df = lake.table(layout.LATEST_WEATHER).read()
    return scoring.delay_scores(
        marts.delay_features(events_df, routes_df, weather_df), lake
    )


BATCH_JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _BATCH_MODULES
    for name, job in inspect.getmembers(module, _is_batch_job)
}

STREAM_JOBS: dict[str, Callable[[Lakehouse], DataStreamWriter]] = {
    "flight_refinement": _with_bronze_sources(
        flight_streams.refine, feeds.FLIGHT_EVENTS
    ),
    "operations_summary": _with_bronze_sources(
        flight_streams.operations_summary, feeds.FLIGHT_EVENTS
    ),
    "delay_features": _with_bronze_sources(
        flight_streams.delay_features, feeds.FLIGHT_EVENTS
    ),
    "flight_status_board": _with_bronze_sources(
        flight_streams.status_board, feeds.FLIGHT_EVENTS
    ),
    "airport_delay_windows": _with_bronze_sources(
        flight_streams.airport_delay_windows, feeds.FLIGHT_EVENTS
    ),
    "latest_weather": _with_bronze_sources(current.weather, feeds.WEATHER_EVENTS),
    "current_aircraft": _with_bronze_sources(
        current.aircraft, feeds.AIRCRAFT_CDC_EVENTS
    ),
    "bag_sessions": _with_bronze_sources(
        baggage_streams.sessions, feeds.BAGGAGE_EVENTS
    ),
    "overdue_bags": _with_bronze_sources(
        baggage_streams.overdue_bags, feeds.BAGGAGE_EVENTS
    ),
    "cancelled_flight_bags": _with_bronze_sources(
        baggage_streams.cancelled_flight_bags, feeds.BAGGAGE_EVENTS, feeds.FLIGHT_EVENTS
    ),
    "delay_scoring": _score_refined_reports,
}

# Tables that merges and streaming jobs append to. None of them is read as a streaming source.
COMPACTED_TABLES = (
    layout.FLIGHT_EVENTS_CLEAN,
    layout.WEATHER_EVENTS_CLEAN,
    layout.BAGGAGE_EVENTS_CLEAN,
    layout.AIRCRAFT_CHANGES,
    flight_streams.STATUS_BOARD,
    flight_streams.SUMMARIZED_EVENTS,
    flight_streams.FEATURE_SOURCE_EVENTS,
    flight_streams.DEPARTURE_REPORTS,
    baggage_streams.SESSION_SCANS,
    baggage_streams.DEADLINE_SCANS,
    baggage_streams.CHECK_INS_AND_CANCELLATIONS,
    baggage_streams.CANCELLED_FLIGHT_BAGS,
)

STATUS_REPORTS: dict[str, Callable[[Lakehouse], DataFrame]] = {
    "tables": workflow.stored_tables,
    "runs": workflow.run_history,
    "bronze": bronze.inventory,
    "lookup_keys": bronze.key_deliveries,
    "files": bronze.file_audit,
}
