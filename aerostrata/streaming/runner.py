"""Configure and run streaming writers."""

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# State grows with every distinct key, so keep it on disk in RocksDB and checkpoint only each micro-batch's changes.
# Row count tracking is disabled because it costs an extra lookup for every key written.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_QUERY_START_LOCK = Lock()


def build_foreach_batch_writer(
    stream_df: DataFrame,
    checkpoint_path: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch and its ID to ``process_batch``, replaying the last after a failure."""
    conf = stream_df.sparkSession.conf
    for key, value in _STATE_SETTINGS.items():
        conf.set(key, conf.get(key, value))
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(process_batch)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop."""
    query = _start_query(writer.trigger(availableNow=True))
    try:
        query.awaitTermination()
    finally:
        query.stop()


def start_with_interval(writer: DataStreamWriter, interval: str) -> StreamingQuery:
    """Start a query that triggers every ``interval`` (e.g. "1 minute") until it is stopped."""
    return _start_query(writer.trigger(processingTime=interval))


def _start_query(writer: DataStreamWriter) -> StreamingQuery:
    """Start a query. In local mode, use one state store partition per core instead of 200, unless explicitly set."""
    spark = SparkSession.active()
    with _QUERY_START_LOCK:
        if spark.sparkContext.master.partition("[")[0] != "local" or spark.conf.get(
            _PARTITIONS_SETTING, None
        ):
            return writer.start()
        spark.conf.set(_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
        try:
            return writer.start()
        finally:
            spark.conf.unset(_PARTITIONS_SETTING)
