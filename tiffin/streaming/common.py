"""Shared plumbing for the streaming jobs.

Every job writes through ``foreachBatch`` into per-batch folders
(``<table>/batch_id=N``) that are *replaced* when a batch runs again. After a
failure Spark replays the last uncommitted batch from its checkpoint, so the
replay overwrites its own earlier partial output: the output tables hold each
input row once, even though delivery to external sinks is at-least-once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

ONE_SECOND = "1 second"
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Replace batch ``batch_id`` of the output table at ``table_dir``."""
    df.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")


def read_output(spark: SparkSession, table_dir: str, schema=None, base_path: str | None = None) -> DataFrame:
    """Read an output table written by ``write_batch`` (all batches; empty if none ran).

    ``table_dir`` may be a glob; ``base_path`` then names the table root for
    partition discovery.
    """
    from pyspark.errors import AnalysisException

    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if base_path is not None:
        path = table_dir
        reader = reader.option("basePath", base_path)
    else:
        path = f"{table_dir}/batch_id=*"
        reader = reader.option("basePath", table_dir)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if schema is None or error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def start(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str,
          processing_time: str | None = ONE_SECOND, available_now: bool = False,
          output_mode: str = "append", name: str | None = None, state_on_disk: bool = False) -> StreamingQuery:
    """Start ``stream`` with ``on_batch`` as its sink and progress kept in ``checkpoint``.

    ``available_now`` processes everything present and stops (catch-up runs and
    tests); otherwise batches run every ``processing_time``. ``state_on_disk``
    keeps state that outgrows memory in RocksDB, and saves only each batch's changes.
    """
    writer = (stream.writeStream.foreachBatch(on_batch)
                    .option("checkpointLocation", checkpoint)
                    .outputMode(output_mode))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    if not state_on_disk:
        return writer.start()
    # A query takes over the session's settings when it starts.
    conf = stream.sparkSession.conf
    before = {key: conf.get(key, None) for key in STATE_ON_DISK}
    try:
        for key, value in STATE_ON_DISK.items():
            conf.set(key, value)
        return writer.start()
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``available_now`` query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {query.exception()}")
