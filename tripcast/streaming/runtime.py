"""Shared helpers for streaming jobs: stream sources, deduplication and sinks.

Every job processes the available data and then stops. Its checkpoint is stored in its output directory, so the
next run with that directory processes only new files, and an interrupted run resumes without loss or duplicates.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from tripcast.functions.values import column_named
from tripcast.session import is_local, preferring
from tripcast.sources import files
from tripcast.sources.inputs import (
    Source,
    fingerprint,
    is_csv,
    resolve_table_path,
    read_table,
)
from tripcast.sources.tables import Table

BATCHES = 3
MAX_FILES_PER_BATCH = 10_000

# State grows with the input. RocksDB keeps it on disk and checkpoints only each micro-batch's changes.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def open_stream(
    spark: SparkSession,
    source: Source,
    name: str,
    output: str,
    *,
    further: bool = False,
) -> DataFrame:
    """Open the named input as a stream of several micro-batches, with the same columns as `read_table`.

    A plain Parquet directory is streamed in place. Any other input, such as a single file, cannot be streamed
    directly, so it is first staged once as Parquet files under `<output>/inbox`.
    """
    df = read_table(spark, source, name, further=further)
    path = resolve_table_path(spark, source, name)
    if (
        is_csv(path)
        or not files.is_directory(spark, path)
        or Table(spark, path).exists()
    ):
        staging_table = Table(spark, f"{output}/inbox")
        input_fingerprint = fingerprint(spark, source, [name])
        if staging_table.exists() and input_fingerprint not in staging_table.batches():
            raise ValueError(
                f"{path} has changed. Deliver a growing input as a folder of Parquet files."
            )
        staging_table.replace_once(
            input_fingerprint,
            lambda: df.repartition(max(BATCHES, df.rdd.getNumPartitions())),
        )
        [path] = staging_table.folders()
    files_per_batch = min(
        max(1, files.count_files(spark, path) // BATCHES), MAX_FILES_PER_BATCH
    )
    return (
        file_stream_reader(spark, files_per_batch)
        .schema(df.schema)
        .parquet(path)
        .select(*map(column_named, df.columns))
    )


def file_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a file stream reader. Overrides `maxFileAge`, whose default skips files a week older than the newest."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def deduplicate_stream(
    stream: DataFrame, key_columns: Sequence[str], state_ttl: str | None = None
) -> DataFrame:
    """Emit one row per key, regardless of how late or how often duplicates arrive.

    Spark's streaming deduplication has no partial aggregation step and would send all duplicates of a row to
    one task, so duplicates within each Arrow batch are dropped before the shuffle.

    By default, keys stay in state indefinitely. If duplicates are known to arrive within a given interval, pass it
    as `state_ttl` (e.g. '30 days') to bound the state. The watermark uses processing time, so no row is dropped as late.
    """
    key_columns = list(key_columns)

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_columns)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(
                key_columns, use_threads=False
            ).aggregate([("row", "min")])["row_min"]
            yield batch.take(first_indices.combine_chunks())

    locally_deduplicated = stream.mapInArrow(deduplicate_arrow_batches, stream.schema)
    if state_ttl is None:
        return locally_deduplicated.dropDuplicates(key_columns)
    watermarked = locally_deduplicated.withColumn(
        "_seen", current_timestamp()
    ).withWatermark("_seen", state_ttl)
    return watermarked.dropDuplicatesWithinWatermark(key_columns).drop("_seen")


def run_parquet_sink(
    stream: DataFrame, output: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append the stream to the Parquet directory `<output>/<name>` exactly once and return its contents."""
    spark = stream.sparkSession
    path = f"{output}/{name}"
    _run_query(
        spark,
        stream.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by),
        output,
    )
    return spark.read.schema(stream.schema).parquet(path).select(*stream.columns)


def run_for_each_batch(
    stream: DataFrame, output: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call `process_batch` on each micro-batch's new or updated rows.

    After an interruption, the last batch is replayed with the same batch ID.
    """
    _run_query(
        stream.sparkSession,
        stream.writeStream.outputMode("update").foreachBatch(process_batch),
        output,
    )


def run_upsert_sink(
    updates: DataFrame, output: str, name: str, key_columns: Sequence[str]
) -> DataFrame:
    """Upsert each micro-batch's updated rows into the table `<output>/<name>` and return its contents.

    Rows hold full values rather than deltas, so writes are idempotent.
    """
    table = Table(updates.sparkSession, f"{output}/{name}", key_columns)
    run_for_each_batch(updates, output, lambda batch_df, _: table.add(batch_df))
    return table.read_or_empty(updates.schema.toDDL())


def _run_query(spark: SparkSession, writer: DataStreamWriter, output: str) -> None:
    # Each shuffle partition opens its own state stores, so Spark's default of 200 overloads a single machine.
    local_shuffle_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with preferring(
        spark, _ROCKSDB_STATE_CONF | (local_shuffle_conf if is_local(spark) else {})
    ):
        query = (
            writer.option("checkpointLocation", f"{output}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
