"""Start streaming queries that write micro-batches to warehouse tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

# Use RocksDB because state keyed by customer or transaction ID doesn't fit in executor heap memory.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count adds a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    stream_df: DataFrame,
    checkpoint_location: str,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query with trigger interval ``every`` (e.g. ``"1 minute"``); if unset, process available data and stop.

    Spark replays an unfinished batch on restart, so ``write_batch`` must be idempotent.
    ``STATE_SETTINGS`` supplies the query's defaults for any keys not already set on the session.
    """
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_location
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    conf = stream_df.sparkSession.conf
    missing_keys = [key for key in STATE_SETTINGS if conf.get(key, None) is None]
    for key in missing_keys:
        conf.set(key, STATE_SETTINGS[key])
    try:
        return writer.foreachBatch(write_batch).start()
    finally:
        for key in missing_keys:
            conf.unset(key)
