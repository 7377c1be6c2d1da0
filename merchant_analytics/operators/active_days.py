"""Active merchants over any range of days, from one small stored summary per day.

A summary is a HyperLogLog sketch of the day's merchants.  Sketches of
different days can be merged, so a range of days needs no transactions.
Merging the same merchant twice changes nothing: new rows are summarised by
themselves and their sketches added beside those of the same day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchant_analytics.functions.columns import APPROVED, EVENT_TIME, status_is

#: Sketches of 2^14 registers have a standard error of 0.8 %.
REGISTER_BITS = 14


def add_daily_summaries(tx: DataFrame, path: str) -> None:
    """Add the sketches of these rows' days to the ones stored at ``path``; a repeated run does no harm."""
    sales = tx.where(status_is(APPROVED) & F.col("merchant_id").isNotNull() & F.col(EVENT_TIME).isNotNull())
    daily = sales.groupBy(F.col(EVENT_TIME).cast("date").alias("day")).agg(F.hll_sketch_agg("merchant_id", REGISTER_BITS).alias("merchants"))
    daily.write.mode("append").parquet(path)


def active_merchants(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """Approximate number of different merchants with a sale from the first to the last day, as one row."""
    days = summaries.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    merged = days.agg(F.hll_union_agg("merchants").alias("merchants"))
    return merged.select(F.coalesce(F.hll_sketch_estimate("merchants"), F.lit(0)).cast("bigint").alias("active_merchants"))


def rolling_active_merchants(summaries: DataFrame, days: int = 28) -> DataFrame:
    """For every day from the first to the last summary, the active merchants of the ``days`` days that end with it."""
    ends = summaries.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    calendar = ends.select(F.explode(F.sequence("first", "last")).alias("day"))
    # A day counts for itself and the days after it.  There are as many rows as days, however many sales they had.
    counted = summaries.select(F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day"), "merchants")
    merged = counted.groupBy("day").agg(F.hll_sketch_estimate(F.hll_union_agg("merchants")).alias("active_merchants"))
    return calendar.join(merged, "day", "left").select("day", F.coalesce("active_merchants", F.lit(0)).cast("bigint").alias("active_merchants"))
