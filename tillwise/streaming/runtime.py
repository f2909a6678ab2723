"""Shared helpers for reading, starting and resuming streaming queries.

Each stream monitors a directory for Parquet files and stores its checkpoint in its output
directory so the two stay in sync. No stream sets a watermark, so late data is never dropped.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillwise.jobs.reports import Report, report
from tillwise.plans.scratch import is_local
from tillwise.settings import BATCH_BYTES
from tillwise.sources import files
from tillwise.sources.tables import Table

BatchWriter = Callable[[DataFrame, int], None]

# State never expires, so store it on disk with RocksDB rather than on the JVM heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Renames are already atomic on a mounted filesystem. Spark's default manager shells out for them.
_MOUNTED_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    )
}


def read_stream(spark: SparkSession, source_dir: str, schema: StructType) -> DataFrame:
    """Stream Parquet files from a directory, processing any backlog in size-limited micro-batches.

    The stream uses a separate session with a copy of the caller's configuration, so its settings
    do not affect other queries.
    """
    stream_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - stream_session.conf.getAll.items():
        stream_session.conf.set(key, value)
    reader = stream_session.readStream.schema(schema).option(
        "maxBytesPerTrigger", BATCH_BYTES.of(spark)
    )
    return reader.parquet(source_dir)


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that triggers every ``trigger_interval``.

    Without an interval, the query processes all available data and stops. Configuration defaults
    apply only to settings that the caller has left unset.
    """
    defaults = dict(_STATE_STORE_CONF)
    if files.qualify_path(spark, output_dir).startswith("file:"):
        defaults |= _MOUNTED_CHECKPOINT_CONF
    if is_local(spark):
        # Each partition has its own state store, so the default of 200 is excessive in local mode.
        defaults["spark.sql.shuffle.partitions"] = spark.sparkContext.defaultParallelism
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return writer.trigger(**trigger).start(
        checkpointLocation=f"{output_dir}/checkpoint"
    )


def start_foreach_batch_query(
    df: DataFrame,
    write_batch: BatchWriter,
    output_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to ``write_batch``.

    Delivery is at-least-once, so ``write_batch`` may receive the same batch again.
    """
    writer = df.writeStream.outputMode("update").foreachBatch(write_batch)
    return _start_query(df.sparkSession, writer, output_dir, trigger_interval)


def start_append_query(
    df: DataFrame, table_name: str, output_dir: str, trigger_interval: str | None
) -> StreamingQuery:
    """Append rows exactly once to the Parquet directory ``<output_dir>/<table_name>``."""
    writer = df.writeStream.format("parquet").option(
        "path", f"{output_dir}/{table_name}"
    )
    return _start_query(df.sparkSession, writer, output_dir, trigger_interval)


def materialize_batch(batch_df: DataFrame) -> None:
    """Execute an already written batch with the no-op sink, as state is only saved on execution."""
    batch_df.write.format("noop").mode("append").save()


def upsert_batch(
    updates_df: DataFrame, batch_id: int, path: str, key_columns: list[str]
) -> Table:
    """Upsert a micro-batch into the table at ``path``, unless a previous attempt committed it."""
    table = Table(updates_df.sparkSession, path, key_columns)
    if table.has(batch_id):
        materialize_batch(updates_df)
    else:
        table.upsert(updates_df, batch_id)
    return table


def iter_batch_reports(
    query: StreamingQuery, poll_seconds: int = 5
) -> Iterator[Report]:
    """Poll a query until it terminates, logging and yielding metrics for each non-empty batch."""
    last_batch_id, terminated = -1, False
    while not terminated:
        terminated = query.awaitTermination(poll_seconds)
        for progress in query.recentProgress:
            if progress.batchId > last_batch_id and progress.numInputRows:
                last_batch_id = progress.batchId
                metrics = {
                    name: row.asDict() for name, row in progress.observedMetrics.items()
                }
                yield report(
                    "batch", batch=last_batch_id, rows=progress.numInputRows, **metrics
                )
