"""The price profile in force at each sale: a join with the last row up to a time.

Sales and profiles are laid into one line per merchant and calendar month, and every
sale takes the last profile before it.  What holds at the start of a month is handed
on from earlier months first, so a busy merchant's months are worked on apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchant_analytics.functions.columns import AMOUNT, APPROVED, EVENT_TIME, FEE, STATUS, status_is
from merchant_analytics.operators.common import latest_arrivals


def with_last_before(rows: DataFrame, marks: DataFrame, key: str, day: str, mark: str) -> DataFrame:
    """Add to each row the largest ``mark`` of its ``key`` whose day is not after its own, else null.

    ``marks`` has the columns ``key``, ``day`` and ``mark``; ``mark`` is a struct that begins with
    the day.  Rows with a null key or day find nothing; a null key must not be common.
    """
    month = F.trunc(day, "month").alias("_month")
    marks = marks.where(F.col(key).isNotNull() & F.col(day).isNotNull())
    newest = marks.groupBy(key, month).agg(F.max(mark).alias("_newest"))
    needed = rows.select(key, month).distinct().withColumn("_needed", F.lit(True))
    months = needed.join(newest, [key, "_month"], "full")
    earlier = Window.partitionBy(key).orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    at_start = months.withColumn(mark, F.max("_newest").over(earlier)).where(F.col("_needed") & F.col(mark).isNotNull())
    handed_on = at_start.select(key, "_month", F.col("_month").alias(day), mark)
    line = (
        rows.select("*", month, F.lit(True).alias("_row"))
        .unionByName(marks.select(key, day, mark, month), allowMissingColumns=True)
        .unionByName(handed_on, allowMissingColumns=True)
    )
    # Rows of one day are peers, so a mark also holds for the rows of its own day.
    so_far = Window.partitionBy(key, "_month").orderBy(day)
    return line.withColumn(mark, F.max(mark).over(so_far)).where("_row").drop("_month", "_row")


def price_in_force(tx: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every approved sale with the profile valid on its day, the fee it should have cost and how far the charged fee is off.

    A profile counts from the day it was created until the merchant's next one.  Sales without a profile stay, with nulls.
    """
    sales = latest_arrivals(tx, "merchant_id", EVENT_TIME, AMOUNT, FEE, STATUS).where(status_is(APPROVED))
    # Sales without a merchant stand alone under their own id instead of meeting in one task.
    sales = sales.withColumns({"_key": F.coalesce("merchant_id", "transaction_id"), "_day": F.col(EVENT_TIME).cast("date")})
    profile = F.struct("created_at", "price_profile_id", "pricing_model", "base_rate")
    marks = profiles.select(F.col("merchant_id").alias("_key"), F.col("created_at").alias("_day"), profile.alias("_profile"))
    priced = with_last_before(sales, marks, "_key", "_day", "_profile")
    found = lambda c: F.when(F.col("merchant_id").isNotNull(), F.col(f"_profile.{c}"))
    expected = F.round(F.col(AMOUNT) * F.col("base_rate"), 2).cast("decimal(12,2)")
    return (
        priced.select("transaction_id", "merchant_id", *[found(c).alias(c) for c in ("price_profile_id", "pricing_model", "base_rate")], FEE, AMOUNT)
        .withColumn("expected_fee", expected)
        .withColumn("fee_difference", (F.col(FEE) - F.col("expected_fee")).cast("decimal(13,2)"))
        .drop(AMOUNT)
    )


PRICE_IN_FORCE_SQL = """
WITH s AS (
  SELECT * FROM (
    SELECT * FROM transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC) = 1
  ) WHERE transaction_status = 'Approved'
), p AS (
  SELECT s.transaction_id, s.merchant_id, q.price_profile_id, q.pricing_model, q.base_rate, s.fee_amount,
         round(s.transaction_amount * q.base_rate, 2)::DECIMAL(12,2) AS expected_fee
  FROM s LEFT JOIN price_profiles q
    ON q.merchant_id = s.merchant_id AND q.created_at <= s.transaction_timestamp::DATE
  QUALIFY row_number() OVER (PARTITION BY s.transaction_id ORDER BY q.created_at DESC NULLS LAST, q.price_profile_id DESC) = 1
)
SELECT *, (fee_amount - expected_fee)::DECIMAL(13,2) AS fee_difference FROM p
"""
