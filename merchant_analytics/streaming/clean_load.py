"""Continuous load of the feed into a clean table keyed by ``transaction_id``.

Each micro-batch is validated against the merchants and terminals (static
tables joined to the batch), invalid rows go to a quarantine sink with the
names of the rules they break, and the valid rows are reduced to the latest
arrival per id within the batch.  The clean table has the layout of
:mod:`merchant_analytics.plans.clean_table`: each micro-batch is one batch
folder, and the table is the latest arrival per id over all of them, which
is exactly the batch upsert of every row seen so far, however late a
correction arrives.  Replaying a micro-batch after a crash rewrites the same
folder, so nothing is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchant_analytics.plans.clean_table import (
    changes_dir,
    latest_per_id,
    quarantine_dir,
    read_clean_table,
    write_batch,
    writer_folder,
)
from merchant_analytics.plans.upsert import split_valid_rows
from merchant_analytics.streaming.feed import FILES_PER_BATCH, read_feed, run_to_end


def start_clean_load(
    spark: SparkSession,
    feed_path: str,
    merchants: DataFrame,
    terminals: DataFrame,
    target_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = FILES_PER_BATCH,
):
    """Start the streaming load; returns the running query."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        # The query's id lasts as long as its checkpoint, so a restart goes on
        # in its own folders and never writes over another writer's.
        writer = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        changes = writer_folder(changes_dir(target_dir), writer)
        quarantine = writer_folder(quarantine_dir(target_dir), writer)
        # Two sinks read the same checked rows, so they are computed once per
        # micro-batch (the batch's size is bounded by the trigger).
        checked = split_valid_rows(batch, merchants, terminals).persist()
        try:
            valid = checked.where(F.size("broken_rules") == 0).drop("broken_rules")
            write_batch(latest_per_id(valid), changes, batch_id)
            write_batch(checked.where(F.size("broken_rules") > 0), quarantine, batch_id)
        finally:
            checked.unpersist()

    writer = read_feed(spark, feed_path, max_files_per_trigger).writeStream.foreachBatch(per_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_quarantine(spark: SparkSession, target_dir: str) -> DataFrame:
    return spark.read.parquet(quarantine_dir(target_dir))


def stream_clean_load(
    spark: SparkSession,
    feed_path: str,
    merchants: DataFrame,
    terminals: DataFrame,
    target_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Process everything available in the feed, then return the clean table."""
    run_to_end(
        start_clean_load(
            spark, feed_path, merchants, terminals, target_dir, checkpoint_dir, True, max_files_per_trigger
        )
    )
    return read_clean_table(spark, target_dir)
