"""Shared pytest fixtures for the Spark session, test datasets and configuration overrides."""

import uuid
from contextlib import suppress
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from aerostrata.operators import dedup, merge, quality
from aerostrata.operators.materialize import BROADCAST_BYTES_SETTING
from aerostrata.operators.ordered import MIN_SLICE_ROWS_SETTING
from aerostrata.plans import feeds, workflow
from aerostrata.session import build_session
from aerostrata.sources.tables import Lakehouse
from tests import made_up
from tests.comparison import get_data_folder

# Force a few dozen rows through the code paths for very large groups and lookup tables too big to broadcast.
LARGE_DATA_SETTINGS = {
    MIN_SLICE_ROWS_SETTING: "4",
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # On inputs this small, code compilation and distributed file listing cost more than they save.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.wholeStage": "false",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lakehouse(spark, str(tmp_path / f"lake_{uuid.uuid4().hex[:8]}"))


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def override(spark):
    """Yield a function that overrides Spark session settings until the end of the test."""
    original_settings = {}

    def apply_overrides(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(override):
    override(LARGE_DATA_SETTINGS)


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Parametrize a test to run on both the small-data and large-data code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def compared(monkeypatch):
    """Record the input row count of each deduplication shuffle during a merge or rebuild."""
    row_counts = []

    def deduplicate_spy(df, keys, order_by):
        row_counts.append(df.count())
        return dedup.greatest_per_key(df, keys, order_by)

    for module in (merge, quality):
        monkeypatch.setattr(module, "greatest_per_key", deduplicate_spy)
    return row_counts


@pytest.fixture
def shuffled_bytes(spark):
    """Return a function that runs a job and returns the total size in bytes of the shuffle files it wrote."""
    disk_block_manager = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    )

    def get_shuffle_file_sizes():
        file_sizes = {}
        for local_dir in disk_block_manager.localDirs():
            for path in Path(local_dir.getPath()).glob("*/shuffle_*.data"):
                with suppress(FileNotFoundError):
                    file_sizes[path] = path.stat().st_size
        return file_sizes

    def measure_shuffle_bytes(job):
        sizes_before = get_shuffle_file_sizes()
        job()
        return sum(
            size
            for path, size in get_shuffle_file_sizes().items()
            if path not in sizes_before
        )

    return measure_shuffle_bytes


@pytest.fixture(scope="session")
def sample():
    return get_data_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_lake(spark, sample, tmp_path_factory):
    """Return a lakehouse refreshed from the sample dataset, ingested as JSON landing files."""
    base_dir = tmp_path_factory.mktemp("sample")
    for feed in feeds.ALL_FEEDS:
        made_up.write_landing_file(
            base_dir / "landing",
            feed,
            pq.read_table(f"{sample}/{feed.name}.parquet").to_pylist(),
        )
    lake = Lakehouse(spark, str(base_dir / "sample_lake"))
    workflow.refresh(lake, str(base_dir / "landing"))
    return lake


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return made_up.write_extracts(
        tmp_path_factory.mktemp("awkward"), **made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return made_up.write_extracts(tmp_path_factory.mktemp("empty"))
