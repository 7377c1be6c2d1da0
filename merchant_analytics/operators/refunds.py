"""Refunds matched to the sales they reverse.

A refund notice names the sale that a refund pays back.  Transactions count
once, by their last arrival in the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchant_analytics.functions.columns import (
    AMOUNT,
    APPROVED,
    EVENT_TIME,
    REFUNDED,
    STATUS,
    SUM_TYPE,
    month_start,
    rounded_ratio,
    status_is,
)
from merchant_analytics.operators.common import latest_arrivals


def _transactions(tx: DataFrame) -> DataFrame:
    return latest_arrivals(tx, "merchant_id", EVENT_TIME, AMOUNT, STATUS)


def refunds_with_sales(latest: DataFrame, notices: DataFrame) -> DataFrame:
    """Every refund with its value and the sale that its notice names, null without one."""
    named = notices.groupBy("refund_transaction_id").agg(
        F.max("original_transaction_id").alias("original_transaction_id")
    )
    refunds = latest.where(status_is(REFUNDED)).select(
        F.col("transaction_id").alias("refund_transaction_id"),
        "merchant_id",
        EVENT_TIME,
        F.abs(AMOUNT).cast("decimal(10,2)").alias("refund_value"),
    )
    return refunds.join(named, "refund_transaction_id", "left")


def refunded_per_sale(refunds: DataFrame) -> DataFrame:
    return (
        refunds.where(F.col("original_transaction_id").isNotNull())
        .groupBy(F.col("original_transaction_id").alias("_sale"))
        .agg(F.sum("refund_value").alias("_refunded"))
    )


def refund_reconciliation(tx: DataFrame, notices: DataFrame) -> DataFrame:
    """Every refund with the sale it reverses and the first thing that is wrong about the pair.

    Outcomes, in the order they are tried: ``unlinked`` (no sale named),
    ``unknown`` (no such transaction), ``not_approved``, ``other_merchant``,
    ``early`` (refunded before it was sold), ``over_refunded`` (all refunds of
    the sale exceed its amount) and ``matched``.
    """
    latest = _transactions(tx)
    refunds = refunds_with_sales(latest, notices)
    sales = latest.join(refunded_per_sale(refunds), F.col("transaction_id") == F.col("_sale")).select(
        "_sale",
        "_refunded",
        F.col("merchant_id").alias("_merchant_id"),
        F.col(EVENT_TIME).alias("_sold_at"),
        F.col(AMOUNT).alias("_amount"),
        F.col(STATUS).alias("_status"),
    )
    # Refunds that name no sale look for their own id, so they don't all meet in one task.
    sought = F.coalesce("original_transaction_id", "refund_transaction_id")
    outcome = (
        F.when(F.col("original_transaction_id").isNull(), "unlinked")
        .when(F.col("_sale").isNull(), "unknown")
        .when(~F.col("_status").eqNullSafe(APPROVED), "not_approved")
        .when(~F.col("merchant_id").eqNullSafe(F.col("_merchant_id")), "other_merchant")
        .when(F.col(EVENT_TIME) < F.col("_sold_at"), "early")
        .when(F.col("_refunded") > F.col("_amount"), "over_refunded")
        .otherwise("matched")
    )
    return refunds.join(sales, sought == F.col("_sale"), "left").select(
        "refund_transaction_id", "merchant_id", "original_transaction_id", "refund_value", outcome.alias("outcome")
    )


def chargeback_exposure(tx: DataFrame, notices: DataFrame) -> DataFrame:
    """Per merchant and month of sale, the share of the approved value refunded since, and its change.

    A refund counts in the month of the sale it reverses, whenever it came.
    The change is taken to the merchant's previous month with sales.
    """
    latest = _transactions(tx)
    refunded = refunded_per_sale(refunds_with_sales(latest, notices))
    sales = latest.where(status_is(APPROVED) & F.col("merchant_id").isNotNull() & F.col(EVENT_TIME).isNotNull())
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(SUM_TYPE)
    monthly = (
        sales.join(refunded, F.col("transaction_id") == F.col("_sale"), "left")
        .groupBy("merchant_id", month_start().alias("month"))
        .agg(total(AMOUNT).alias("approved_value"), total("_refunded").alias("refunded_value"))
    )
    share = F.when(F.col("approved_value") > 0, rounded_ratio("refunded_value", "approved_value", 4, "decimal(38,4)"))
    previous = F.lag("exposure").over(Window.partitionBy("merchant_id").orderBy("month"))
    return (
        monthly.withColumn("exposure", share)
        .withColumn("previous_exposure", previous)
        .withColumn("exposure_change", (F.col("exposure") - F.col("previous_exposure")).cast("decimal(38,4)"))
    )


REFUND_RECONCILIATION_SQL = """
WITH t AS (
  SELECT * FROM transactions
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC) = 1
), r AS (
  SELECT t.*, abs(transaction_amount)::DECIMAL(10,2) AS refund_value, n.original_transaction_id
  FROM t LEFT JOIN (SELECT DISTINCT refund_transaction_id, original_transaction_id FROM refund_notices) n
    ON n.refund_transaction_id = t.transaction_id
  WHERE transaction_status = 'Refunded'
), s AS (
  SELECT r.*, sum(refund_value) OVER (PARTITION BY original_transaction_id) AS refunded FROM r
)
SELECT s.transaction_id AS refund_transaction_id, s.merchant_id, s.original_transaction_id, s.refund_value,
       CASE WHEN s.original_transaction_id IS NULL THEN 'unlinked'
            WHEN o.transaction_id IS NULL THEN 'unknown'
            WHEN o.transaction_status IS DISTINCT FROM 'Approved' THEN 'not_approved'
            WHEN o.merchant_id IS DISTINCT FROM s.merchant_id THEN 'other_merchant'
            WHEN s.transaction_timestamp < o.transaction_timestamp THEN 'early'
            WHEN s.refunded > o.transaction_amount THEN 'over_refunded'
            ELSE 'matched' END AS outcome
FROM s LEFT JOIN t o ON o.transaction_id = s.original_transaction_id
"""

CHARGEBACK_EXPOSURE_SQL = """
WITH t AS (
  SELECT * FROM transactions
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC) = 1
), r AS (
  SELECT n.original_transaction_id AS sale, sum(abs(transaction_amount)) AS refunded
  FROM t JOIN (SELECT DISTINCT refund_transaction_id, original_transaction_id FROM refund_notices) n
    ON n.refund_transaction_id = t.transaction_id
  WHERE transaction_status = 'Refunded' GROUP BY 1
), m AS (
  SELECT merchant_id, date_trunc('month', transaction_timestamp)::DATE AS month,
         coalesce(sum(transaction_amount), 0)::DECIMAL(20,2) AS approved_value,
         coalesce(sum(refunded), 0)::DECIMAL(20,2) AS refunded_value
  FROM t LEFT JOIN r ON r.sale = t.transaction_id
  WHERE transaction_status = 'Approved' AND merchant_id IS NOT NULL AND transaction_timestamp IS NOT NULL
  GROUP BY 1, 2
), c AS (
  SELECT *, (approved_value * 100)::HUGEINT AS a, (refunded_value * 100)::HUGEINT AS b FROM m
), e AS (
  SELECT merchant_id, month, approved_value, refunded_value,
         CASE WHEN a > 0 THEN (((2 * b * 10000 + a) // (2 * a))::DECIMAL(38,0) / 10000)::DECIMAL(38,4) END AS exposure
  FROM c
)
SELECT *, lag(exposure) OVER w AS previous_exposure,
       (exposure - lag(exposure) OVER w)::DECIMAL(38,4) AS exposure_change
FROM e WINDOW w AS (PARTITION BY merchant_id ORDER BY month)
"""
