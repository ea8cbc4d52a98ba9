"""Starting streaming queries with a ``foreachBatch`` sink and a checkpoint."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_stream(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "update", processing_time: str | None = None, name: str | None = None, keyed_state: bool = False):
    """Runs ``stream`` into ``sink``.

    With no ``processing_time`` it processes everything available and returns
    after stopping (``availableNow``); otherwise it returns the running query. ``keyed_state`` keeps
    this query's state in RocksDB, whatever the session's default.
    """
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    spark = stream.sparkSession
    before = spark.conf.get(STATE_STORE)
    if keyed_state:
        spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        query = writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)
    if not processing_time:
        query.awaitTermination()
    return query
