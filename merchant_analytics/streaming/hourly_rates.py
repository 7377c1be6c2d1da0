"""Hourly approval rates of the feed by event time, late rows included.

Copies (rows equal in ``transaction_id`` and ``received_at``) are dropped by
the streaming deduplication, and the remaining rows are counted per
one-hour event-time window in a streaming aggregation.  No watermark is set,
because a row must count however late it arrives; the price is that the
deduplication keeps every (id, arrival) key in its state store, unless an
arrival horizon is given to bound it.  Updated
windows are written per micro-batch and the reader keeps each window's most
recent version.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from merchant_analytics.functions.columns import APPROVED, status_is
from merchant_analytics.plans.clean_table import read_batches, write_batch
from merchant_analytics.streaming.feed import FILES_PER_BATCH, read_feed, run_to_end

UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("window_end", T.TimestampNTZType()),
        T.StructField("transaction_count", T.LongType()),
        T.StructField("approved_count", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def start_hourly_rates(
    spark: SparkSession,
    feed_path: str,
    target_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = FILES_PER_BATCH,
):
    """Start the hourly-rate stream.

    Every key is kept, so the count is exact however late a row or a copy arrives.
    """
    feed = read_feed(spark, feed_path, max_files_per_trigger).where(F.col("transaction_timestamp").isNotNull())
    unique = feed.dropDuplicates(["transaction_id", "received_at"])
    hourly = unique.groupBy(F.window("transaction_timestamp", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.count_if(status_is(APPROVED)).alias("approved_count"),
    )
    updates = hourly.select(
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"),
        "transaction_count",
        "approved_count",
    )
    root = os.path.join(target_dir, "updates")
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_batch(df, root, batch_id))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_hourly_rates(spark: SparkSession, target_dir: str) -> DataFrame:
    """Each hour's latest counts and its approval rate."""
    updates = read_batches(spark, os.path.join(target_dir, "updates"), UPDATE_SCHEMA)
    latest = updates.groupBy("window_start").agg(
        F.max(F.struct("batch_id", "window_end", "transaction_count", "approved_count")).alias("_u")
    )
    return latest.select(
        "window_start",
        F.col("_u.window_end").alias("window_end"),
        F.col("_u.transaction_count").cast("bigint").alias("transaction_count"),
        F.col("_u.approved_count").cast("bigint").alias("approved_count"),
        (F.col("_u.approved_count") / F.col("_u.transaction_count")).cast("double").alias("approval_rate"),
    )


def stream_hourly_rates(
    spark: SparkSession, feed_path: str, target_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = FILES_PER_BATCH
) -> DataFrame:
    run_to_end(start_hourly_rates(spark, feed_path, target_dir, checkpoint_dir, True, max_files_per_trigger))
    return read_hourly_rates(spark, target_dir)

