"""Streaming file sources and helpers for writing streams to the store."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from auditloom.session import call_with_settings, is_local_mode, shuffle_partitions
from auditloom.sources.files import Files
from auditloom.sources.store import Load, Store

# Use RocksDB with changelog checkpointing, because without a watermark state is never evicted.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def file_stream_reader(
    spark: SparkSession, max_files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that discovers files recursively, regardless of their age."""
    # By default, Spark ignores files with a timestamp over a week older than the newest file it has seen.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader.option("maxFilesPerTrigger", max_files_per_batch)
        if max_files_per_batch
        else reader
    )


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: StructType | str
) -> DataFrame:
    """Read the Parquet files under ``input_dir`` as a stream."""
    return file_stream_reader(spark).schema(schema).parquet(input_dir)


def start_loading(
    stream_df: DataFrame,
    store: Store,
    checkpoint_name: str,
    write_fn: Callable[[Load, DataFrame], object],
    *,
    output_mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to ``write_fn`` within a single store load.

    The checkpoint is saved in the store under ``checkpoint_name``, so a restarted query resumes where it stopped. The
    in-flight micro-batch is then reprocessed, so ``write_fn`` must be idempotent.

    Args:
        interval: the processing-time trigger interval, such as ``"1 minute"``. By default the query processes all
            available input and then stops, which suits scheduled jobs.
    """

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with store.load() as load:
            write_fn(load, batch_df)

    writer = (
        stream_df.writeStream.foreachBatch(write_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/checkpoints/{checkpoint_name}")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
    )
    return call_with_settings(
        stream_df.sparkSession, _stream_settings(stream_df.sparkSession), writer.start
    )


def replay(
    df: DataFrame,
    work_dir: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    order_by: str,
    num_chunks: int = 3,
) -> None:
    """Replay a static table through a streaming job in chunks, for example to backfill a new monitor.

    The table is range-partitioned on ``order_by``, a numeric or timestamp column. The chunks are delivered in order as
    files under ``work_dir``, and the job runs from its checkpoint after each one. To resume an interrupted replay, call
    this again with the same directory.
    """
    spark = df.sparkSession
    files = Files(df.sparkSession)
    pending_dir = f"{work_dir}/waiting"
    input_dir = f"{work_dir}/inbox"
    if not files.exists(pending_dir):
        staging_dir = f"{work_dir}/draft-{uuid.uuid4().hex}"
        _assign_deliveries(df, order_by, num_chunks).write.partitionBy(
            "delivery"
        ).parquet(staging_dir)
        files.move(staging_dir, pending_dir)
    files.make_folder(input_dir)
    stream_df = read_parquet_stream(spark, input_dir, df.schema)
    if files.names(input_dir):
        start_query(stream_df).awaitTermination()
    for partition in files.names(pending_dir, "delivery="):
        files.move(f"{pending_dir}/{partition}", f"{input_dir}/{partition}")
        start_query(stream_df).awaitTermination()


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    settings = {
        key: spark.conf.get(key, None) or value
        for key, value in STATE_STORE_DEFAULTS.items()
    }
    if is_local_mode(spark):
        # Every micro-batch commits one state store per partition, so more partitions than cores only add overhead.
        cores = spark.sparkContext.defaultParallelism
        settings["spark.sql.shuffle.partitions"] = str(
            min(shuffle_partitions(spark), cores)
        )
    return settings


def _assign_deliveries(df: DataFrame, order_by: str, num_chunks: int) -> DataFrame:
    sort_key = F.col(order_by).cast("long")
    quantiles = [i / num_chunks for i in range(num_chunks)]
    lower_bounds = (
        df.agg(F.percentile_approx(sort_key, quantiles, 100)).first()[0] or []
    )
    chunk_index = sum(
        ((sort_key >= bound).cast("int") for bound in lower_bounds[1:]), F.lit(0)
    )
    return df.withColumn("delivery", F.lpad(chunk_index.cast("string"), 6, "0"))
