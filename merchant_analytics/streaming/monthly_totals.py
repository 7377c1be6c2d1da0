"""Running approved totals per merchant and month, corrected as late rows arrive.

A transaction counts once, by its latest arrival, and only if that arrival is
Approved, so a correction can move a transaction out of a total (a reversal)
or change its amount.  The totals are kept incrementally, without Python:

* copies of a row are dropped, and a streaming aggregation keeps, per
  ``transaction_id``, the list of its distinct arrivals (usually one to
  three), each tagged with the number of the run and the time of the
  micro-batch that brought it (``current_timestamp()`` is the batch time in a
  stream).  Runs are counted in the target folder, so a restart on a clock
  that is behind still tags its arrivals as newer;
* in update mode each micro-batch emits the lists of the ids it touched;
  the latest arrival before this batch and the latest arrival now give the
  old and the new contribution of the id, and their difference (a
  retraction and an addition) is summed per merchant and month;
* each batch's signed sums are written to a folder named by the batch id
  (replays rewrite the same folder), and the totals are the sums over all
  batch folders.

The checkpoint holds the arrival lists and the progress, so a restarted
query resumes exactly.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from merchant_analytics.functions.columns import AMOUNT, APPROVED, FEE, month_start
from merchant_analytics.plans.clean_table import read_batches, write_batch
from merchant_analytics.sources.files import read_parquet_or_empty
from merchant_analytics.streaming.feed import FILES_PER_BATCH, read_feed, run_to_end

DELTA_SCHEMA = T.StructType(
    [
        T.StructField("merchant_id", T.StringType()),
        T.StructField("month", T.DateType()),
        T.StructField("d_count", T.LongType()),
        T.StructField("d_amount", T.DecimalType(30, 2)),
        T.StructField("d_amount_rows", T.LongType()),
        T.StructField("d_fee", T.DecimalType(30, 2)),
        T.StructField("d_fee_rows", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def _contribution(arrival: Column, sign: int) -> Column:
    """The signed contribution of one arrival; null when it does not count."""
    counts = arrival.isNotNull() & F.coalesce(arrival["transaction_status"] == F.lit(APPROVED), F.lit(False))
    value = F.struct(
        arrival["merchant_id"].alias("merchant_id"),
        arrival["month"].alias("month"),
        F.lit(sign).cast("long").alias("d_count"),
        (arrival[AMOUNT] * F.lit(sign)).cast("decimal(30,2)").alias("d_amount"),
        F.when(arrival[AMOUNT].isNotNull(), F.lit(sign)).otherwise(F.lit(0)).cast("long").alias("d_amount_rows"),
        (arrival[FEE] * F.lit(sign)).cast("decimal(30,2)").alias("d_fee"),
        F.when(arrival[FEE].isNotNull(), F.lit(sign)).otherwise(F.lit(0)).cast("long").alias("d_fee_rows"),
    )
    return F.when(counts, value)


def batch_deltas(touched: DataFrame) -> DataFrame:
    """Signed sums per merchant and month from the arrival lists of the ids a batch touched."""
    arrivals = F.col("arrivals")
    batch_time = F.array_max(F.transform(arrivals, lambda a: a["seen"]))
    earlier = F.filter(arrivals, lambda a: a["seen"] < batch_time)
    # Structs compare field by field, so the maximum is the latest arrival.
    new_latest = F.array_max(arrivals)
    old_latest = F.array_max(earlier)
    changes = touched.select(
        F.explode(
            F.filter(F.array(_contribution(old_latest, -1), _contribution(new_latest, 1)), lambda c: c.isNotNull())
        ).alias("c")
    ).select("c.*")
    return changes.groupBy("merchant_id", "month").agg(
        F.sum("d_count").alias("d_count"),
        F.sum("d_amount").cast("decimal(30,2)").alias("d_amount"),
        F.sum("d_amount_rows").alias("d_amount_rows"),
        F.sum("d_fee").cast("decimal(30,2)").alias("d_fee"),
        F.sum("d_fee_rows").alias("d_fee_rows"),
    )


def _next_run(spark: SparkSession, target_dir: str) -> int:
    """Number of this run of the query, recorded for the next."""
    runs = os.path.join(target_dir, "runs")
    last = read_parquet_or_empty(spark, runs, "run bigint").agg(F.max("run")).first()[0]
    run = 0 if last is None else last + 1
    spark.createDataFrame([(run,)], "run bigint").coalesce(1).write.mode("append").parquet(runs)
    return run


def start_monthly_totals(
    spark: SparkSession,
    feed_path: str,
    target_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = FILES_PER_BATCH,
):
    # The batch time is projected first: an aggregate may only take
    # deterministic arguments, and a column reference is one.
    # Copies (equal in id and arrival time) are dropped first, so the list kept
    # per id has one entry per distinct arrival however often a row is resent.
    feed = (
        read_feed(spark, feed_path, max_files_per_trigger)
        .dropDuplicates(["transaction_id", "received_at"])
        .withColumn("_seen", F.struct(F.lit(_next_run(spark, target_dir)).alias("run"), F.current_timestamp().alias("time")))
    )
    arrival = F.struct(
        F.col("received_at").alias("received_at"),
        F.col("_seen").alias("seen"),
        F.col("merchant_id").alias("merchant_id"),
        month_start().alias("month"),
        F.col("transaction_status").alias("transaction_status"),
        F.col(AMOUNT).alias(AMOUNT),
        F.col(FEE).alias(FEE),
    )
    lists = feed.groupBy("transaction_id").agg(F.collect_list(arrival).alias("arrivals"))
    root = os.path.join(target_dir, "deltas")
    writer = (
        lists.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_batch(batch_deltas(df), root, batch_id))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_monthly_totals(spark: SparkSession, target_dir: str) -> DataFrame:
    """Current totals: the signed sums of all batches, per merchant and month."""
    deltas = read_batches(spark, os.path.join(target_dir, "deltas"), DELTA_SCHEMA)
    sums = deltas.groupBy("merchant_id", "month").agg(
        F.sum("d_count").alias("_count"),
        F.sum("d_amount").alias("_amount"),
        F.sum("d_amount_rows").alias("_amount_rows"),
        F.sum("d_fee").alias("_fee"),
        F.sum("d_fee_rows").alias("_fee_rows"),
    )
    return sums.where(F.col("_count") > 0).select(
        "merchant_id",
        "month",
        F.col("_count").cast("bigint").alias("transaction_count"),
        F.when(F.col("_amount_rows") > 0, F.col("_amount")).cast("decimal(20,2)").alias("total_transaction_value"),
        F.when(F.col("_fee_rows") > 0, F.col("_fee")).cast("decimal(20,2)").alias("total_fee"),
    )


def stream_monthly_totals(
    spark: SparkSession, feed_path: str, target_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = FILES_PER_BATCH
) -> DataFrame:
    run_to_end(start_monthly_totals(spark, feed_path, target_dir, checkpoint_dir, True, max_files_per_trigger))
    return read_monthly_totals(spark, target_dir)
