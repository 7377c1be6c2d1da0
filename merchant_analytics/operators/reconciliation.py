"""The external profitability report against the merchants' own transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchant_analytics.functions.columns import AMOUNT, APPROVED, EVENT_TIME, FEE, STATUS, month_start, status_is
from merchant_analytics.functions.money import parse_money
from merchant_analytics.operators.common import latest_arrivals

SIDES = ["own_value", "report_value", "own_fee", "report_fee"]


def reconcile_external_report(report: DataFrame, tx: DataFrame, merchants: DataFrame) -> DataFrame:
    """Value and fees per merchant category and month in the report, in the books, and how far they are apart.

    Both sides are added up before they meet.  A missing category or month is a group of its own.
    """
    nothing = F.lit(0).cast("decimal(18,4)")
    date = F.when(F.col("month").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.expr("try_cast(month AS date)"))
    reported = report.distinct().select(
        "mcc",
        F.trunc(date, "month").alias("month"),
        nothing.alias("own_value"),
        parse_money(F.col("value_of_transactions")).alias("report_value"),
        nothing.alias("own_fee"),
        parse_money(F.col("merchant_service_fee")).alias("report_fee"),
    )
    sales = latest_arrivals(tx, "merchant_id", EVENT_TIME, AMOUNT, FEE, STATUS).where(status_is(APPROVED))
    monthly = sales.groupBy("merchant_id", month_start().alias("month")).agg(F.sum(AMOUNT).alias("value"), F.sum(FEE).alias("fee"))
    category = merchants.groupBy("merchant_id").agg(F.max(F.substring_index("industry", " - ", 1)).alias("mcc"))
    booked = monthly.join(category, "merchant_id", "left").select("mcc", "month", F.col("value").alias("own_value"), nothing.alias("report_value"), F.col("fee").alias("own_fee"), nothing.alias("report_fee"))
    sums = [F.coalesce(F.sum(c), nothing).cast("decimal(28,4)").alias(c) for c in SIDES]
    both = reported.unionByName(booked).groupBy("mcc", "month").agg(*sums)
    gap = lambda kind: (F.col(f"report_{kind}") - F.col(f"own_{kind}")).cast("decimal(29,4)").alias(f"{kind}_gap")
    return both.select("mcc", "month", "own_value", "report_value", gap("value"), "own_fee", "report_fee", gap("fee"))


RECONCILE_EXTERNAL_REPORT_SQL = r"""
WITH texts AS (
  SELECT DISTINCT * FROM external_profitability
), plain AS (
  SELECT mcc, month, regexp_replace(trim(value_of_transactions), '[$,]', '', 'g') AS v, regexp_replace(trim(merchant_service_fee), '[$,]', '', 'g') AS f FROM texts
), signed AS (
  SELECT mcc, month, CASE WHEN v LIKE '(%)' THEN '-' || v[2:-2] ELSE v END AS v, CASE WHEN f LIKE '(%)' THEN '-' || f[2:-2] ELSE f END AS f FROM plain
), report AS (
  SELECT mcc, date_trunc('month', CASE WHEN regexp_full_match(month, '\d{4}-\d{2}-\d{2}') THEN try_cast(month AS DATE) END)::DATE AS month,
         sum(CASE WHEN regexp_full_match(v, '-?(\d+\.?\d*|\.\d+)') THEN v::DECIMAL(18,4) END) AS value,
         sum(CASE WHEN regexp_full_match(f, '-?(\d+\.?\d*|\.\d+)') THEN f::DECIMAL(18,4) END) AS fee
  FROM signed GROUP BY ALL
), sales AS (
  SELECT * FROM (SELECT * FROM transactions QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC) = 1)
  WHERE transaction_status = 'Approved'
), kinds AS (
  SELECT DISTINCT merchant_id, split_part(industry, ' - ', 1) AS mcc FROM merchants
), books AS (
  SELECT mcc, date_trunc('month', transaction_timestamp)::DATE AS month, sum(transaction_amount) AS value, sum(fee_amount) AS fee
  FROM sales LEFT JOIN kinds USING (merchant_id) GROUP BY ALL
), sides AS (
  SELECT coalesce(b.mcc, r.mcc) AS mcc, coalesce(b.month, r.month) AS month,
         coalesce(b.value, 0)::DECIMAL(28,4) AS own_value, coalesce(r.value, 0)::DECIMAL(28,4) AS report_value,
         coalesce(b.fee, 0)::DECIMAL(28,4) AS own_fee, coalesce(r.fee, 0)::DECIMAL(28,4) AS report_fee
  FROM books b FULL JOIN report r ON b.mcc IS NOT DISTINCT FROM r.mcc AND b.month IS NOT DISTINCT FROM r.month
)
SELECT mcc, month, own_value, report_value, report_value - own_value AS value_gap, own_fee, report_fee, report_fee - own_fee AS fee_gap FROM sides
"""
