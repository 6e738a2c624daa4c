"""Query inputs, read from either a lakehouse or raw Parquet extracts."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from aerostrata.operators.quality import FeedCleaner
from aerostrata.plans import cleaning, feeds, layout, marts
from aerostrata.session import configure_session
from aerostrata.sources import files
from aerostrata.sources.landing import LINEAGE, Feed
from aerostrata.sources.partitioning import LOAD_ID
from aerostrata.sources.tables import Lakehouse, TableSpec


class Datasets:
    """Provide access to the raw and cleaned datasets at ``location``.

    The location is either a lakehouse root or a directory of raw extracts named ``<table>.parquet``. Tables that
    exist in the lakehouse are read directly; everything else is computed from the raw data on demand. Lineage
    columns are dropped from silver and gold datasets.
    """

    def __init__(self, spark: SparkSession, location: str):
        configure_session(spark)
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self.is_lakehouse = any(
            files.exists(spark, f"{location}/{layer}") for layer in ("bronze", "silver")
        )
        self._extracts: dict[str, DataFrame] = {}

    @cached_property
    def lake(self) -> Lakehouse:
        """The output lakehouse: the location itself, or a scratch lakehouse for extracts, which are read-only."""
        return (
            Lakehouse(self.spark, self.location)
            if self.is_lakehouse
            else Lakehouse.scratch(self.spark)
        )

    def lake_with_bronze(self, *required_feeds: Feed) -> Lakehouse:
        """Return :attr:`lake`, mounting extracts as the bronze tables of ``required_feeds`` if necessary."""
        if not self.is_lakehouse:
            for feed in required_feeds:
                self.lake.table(feed.table).mount(self._extract_path(feed.name))
        return self.lake

    def store(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table in :attr:`lake` with ``df`` and read it back."""
        table = self.lake.table(spec)
        table.replace(df)
        return _drop_lineage_columns(table.read())

    def is_stored(self, spec: TableSpec) -> bool:
        """Return whether the location is a lakehouse that contains the table."""
        return self.is_lakehouse and self.lake.table(spec).exists()

    def stored_or(
        self, spec: TableSpec, fallback: Callable[[], DataFrame]
    ) -> DataFrame:
        """Read the table if it exists; otherwise compute it by calling ``fallback``."""
        return _drop_lineage_columns(
            self.lake.table(spec).read() if self.is_stored(spec) else fallback()
        )

    def extract(self, name: str) -> DataFrame:
        """Read a Parquet extract. The DataFrame is memoized so that its files are listed only once."""
        if name not in self._extracts:
            self._extracts[name] = self.spark.read.parquet(self._extract_path(name))
        return self._extracts[name]

    def bronze(self, feed: Feed) -> DataFrame:
        """Return a feed's raw rows, including any lineage columns."""
        return (
            self.lake.table(feed.table).read()
            if self.is_lakehouse
            else self.extract(feed.name)
        )

    def flight_events(self) -> DataFrame:
        """Return the cleaned flight reports."""
        return self._clean(
            layout.FLIGHT_EVENTS_CLEAN, cleaning.FLIGHTS, feeds.FLIGHT_EVENTS
        )

    def quarantine(self) -> DataFrame:
        """Return the invalid flight reports with their rejection reason."""
        return self.stored_or(
            layout.FLIGHT_EVENTS_QUARANTINE,
            lambda: cleaning.get_rejected_flights(self.bronze(feeds.FLIGHT_EVENTS)),
        )

    def flights(self) -> DataFrame:
        """Return the latest report for each flight."""
        return marts.get_latest_reports(self.flight_events())

    def operated_flights(self) -> DataFrame:
        """Return the latest report for each flight that was not cancelled."""
        return self.flights().filter(~marts.is_cancelled())

    def weather(self) -> DataFrame:
        """Return the cleaned weather observations."""
        return self._clean(
            layout.WEATHER_EVENTS_CLEAN, cleaning.WEATHER, feeds.WEATHER_EVENTS
        )

    def bag_scans(self) -> DataFrame:
        """Return the cleaned bag scans."""
        return self._clean(
            layout.BAGGAGE_EVENTS_CLEAN, cleaning.BAGGAGE, feeds.BAGGAGE_EVENTS
        )

    def aircraft_changes(self) -> DataFrame:
        """Return the cleaned aircraft CDC events, including deletes."""
        return cleaning.AIRCRAFT_CHANGES.clean(self.bronze(feeds.AIRCRAFT_CDC_EVENTS))

    def aircraft_history(self) -> DataFrame:
        """Return the SCD Type 2 aircraft history."""
        return self.stored_or(
            layout.AIRCRAFT_HISTORY,
            lambda: cleaning.build_aircraft_scd2_history(self.aircraft_changes()),
        )

    def operations_summary(self) -> DataFrame:
        """Return the gold operations summary."""
        return self.stored_or(
            layout.FLIGHT_OPERATIONS_SUMMARY,
            lambda: marts.operations_summary(self.flight_events()),
        )

    def delay_features(self) -> DataFrame:
        """Return the gold delay features for each report, using the latest weather."""
        return self.stored_or(
            layout.FLIGHT_DELAY_FEATURES,
            lambda: marts.delay_features(
                self.flight_events(), self.bronze(feeds.ROUTES), self.weather()
            ),
        )

    def feature_delays(self) -> DataFrame:
        """Return the airports and delay of each gold feature row. Skips the weather join, which adds no rows."""
        features_df = self.stored_or(
            layout.FLIGHT_DELAY_FEATURES,
            lambda: marts.with_route(self.flight_events(), self.bronze(feeds.ROUTES)),
        )
        return features_df.select(*marts.ROUTE, "delay_minutes")

    def departure_features(self) -> DataFrame:
        """Return the features for each operated flight, using the weather as of its scheduled departure."""
        return marts.departure_features(
            self.operated_flights(), self.bronze(feeds.ROUTES), self.weather()
        )

    def _extract_path(self, name: str) -> str:
        return f"{self.location}/{name}.parquet"

    def _clean(self, spec: TableSpec, cleaner: FeedCleaner, feed: Feed) -> DataFrame:
        return self.stored_or(spec, lambda: cleaner.clean(self.bronze(feed)))


def _drop_lineage_columns(df: DataFrame) -> DataFrame:
    return df.drop(*LINEAGE, LOAD_ID)
