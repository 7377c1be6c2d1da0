"""Business KPIs: rates, means and calendar-month aggregates of the feed.

Means are exact decimal sums divided by non-null counts, computed as doubles;
rates are count ratios.  Month buckets are computed from the event time,
through ``date`` so that a timestamp without zone stays zone-free.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchant_analytics.functions.columns import (
    AMOUNT,
    APPROVED,
    FEE,
    REFUNDED,
    count_where,
    fraction,
    mean_of,
    money_sum,
    month_start,
    month_start_ts,
    rounded_ratio,
    status_is,
    sum_where,
)


def _rows() -> F.Column:
    return F.count(F.lit(1))


def avg_approved_amount(tx: DataFrame) -> DataFrame:
    """Mean of the non-null amounts of approved rows; null when there is none."""
    approved = tx.where(status_is(APPROVED))
    return approved.agg(
        mean_of(F.sum(AMOUNT), F.count(AMOUNT)).alias("avg_transaction_amount"),
    )


def approval_rate(tx: DataFrame) -> DataFrame:
    """Approved rows over all rows, a 0..1 fraction; null for an empty table."""
    return tx.agg(fraction(count_where(status_is(APPROVED)), _rows()).alias("approval_rate"))


def refund_share(tx: DataFrame) -> DataFrame:
    """Refunded rows over all rows, a 0..1 fraction (not a percentage)."""
    return tx.agg(fraction(count_where(status_is(REFUNDED)), _rows()).alias("refund_percentage"))


def monthly_count(tx: DataFrame) -> DataFrame:
    """Rows per calendar month (month as a timestamp), every status."""
    return (
        tx.groupBy(month_start_ts().alias("month"))
        .agg(_rows().alias("transaction_count"))
        .orderBy(F.col("month").asc_nulls_last())
    )


def monthly_net_value(tx: DataFrame) -> DataFrame:
    """Approved plus refunded value per month, signs as stored."""
    return (
        tx.where(status_is(APPROVED, REFUNDED))
        .groupBy(month_start_ts().alias("month"))
        .agg(money_sum(AMOUNT).alias("net_transaction_value"))
        .orderBy(F.col("month").asc_nulls_last())
    )


def monthly_fees(tx: DataFrame) -> DataFrame:
    """Fee sum per calendar month, every status."""
    return (
        tx.groupBy(month_start_ts().alias("month"))
        .agg(money_sum(FEE).alias("total_fee_revenue"))
        .orderBy(F.col("month").asc_nulls_last())
    )


def monthly_refund_impact(tx: DataFrame) -> DataFrame:
    """Refunded value, and the month's total less it (so approved plus declined).

    Both are null in a month without a refunded amount; nothing is coalesced.
    """
    monthly = tx.groupBy(month_start_ts().alias("month")).agg(
        sum_where(AMOUNT, status_is(REFUNDED)).cast("decimal(20,2)").alias("refund_impact"),
        money_sum(AMOUNT).alias("_total"),
    )
    return monthly.select(
        "month",
        "refund_impact",
        (F.col("_total") - F.col("refund_impact")).cast("decimal(21,2)").alias("net_value"),
    ).orderBy(F.col("month").asc_nulls_last())


def value_by_payment_method(tx: DataFrame) -> DataFrame:
    """Approved and refunded value per payment method, largest first (null sums first)."""
    return (
        tx.where(status_is(APPROVED, REFUNDED))
        .groupBy("payment_method")
        .agg(money_sum(AMOUNT).alias("total_transaction_value"))
        .orderBy(F.col("total_transaction_value").desc_nulls_first())
    )


def avg_value_by_channel(tx: DataFrame) -> DataFrame:
    """Mean approved amount per channel, highest first (null means first)."""
    return (
        tx.where(status_is(APPROVED))
        .groupBy("transaction_channel")
        .agg(mean_of(F.sum(AMOUNT), F.count(AMOUNT)).alias("avg_transaction_value"))
        .orderBy(F.col("avg_transaction_value").desc_nulls_first())
    )


def executive_dashboard(tx: DataFrame) -> DataFrame:
    """Monthly headline figures over every status, one pass and one shuffle."""
    monthly = tx.groupBy(month_start().alias("month")).agg(
        _rows().alias("number_of_transactions"),
        money_sum(AMOUNT).alias("total_transaction_value"),
        money_sum(FEE).alias("merchant_service_fee"),
        F.sum(AMOUNT).alias("_amount"),
        F.count(AMOUNT).alias("_amount_rows"),
        count_where(status_is(APPROVED)).alias("_approved"),
        count_where(status_is(REFUNDED)).alias("_refunded"),
    )
    return monthly.select(
        "month",
        "number_of_transactions",
        "total_transaction_value",
        "merchant_service_fee",
        mean_of("_amount", "_amount_rows").alias("avg_transaction_value"),
        fraction("_approved", "number_of_transactions").alias("approval_rate"),
        fraction("_refunded", "number_of_transactions").alias("refund_rate"),
    ).orderBy(F.col("month").asc_nulls_last())


def payment_method_profitability(tx: DataFrame) -> DataFrame:
    """Per month and payment method: approved value, fee revenue and fees as a fraction of value.

    Shows which card schemes earn the most per dollar processed; the fee
    rate is rounded half away from zero to 6 places and null when the value
    is 0 or null.
    """
    monthly = (
        tx.where(status_is(APPROVED))
        .groupBy(month_start().alias("month"), "payment_method")
        .agg(
            F.count(F.lit(1)).alias("approved_count"),
            money_sum(AMOUNT).alias("approved_value"),
            money_sum(FEE).alias("fee_revenue"),
        )
    )
    return monthly.select(
        "month",
        "payment_method",
        "approved_count",
        "approved_value",
        "fee_revenue",
        rounded_ratio("fee_revenue", "approved_value", 6, "decimal(38,6)").alias("fee_rate"),
    ).orderBy(F.col("month").asc_nulls_last(), F.col("payment_method").asc_nulls_last())


def late_arrival_months(tx: DataFrame) -> DataFrame:
    """Per event month, rows that arrived after the month closed.

    A row is late when ``received_at`` is on or after the first day of the
    following month; such months need their monthly figures recomputed.
    """
    month = month_start()
    closes = F.add_months(month, 1).cast("timestamp_ntz")
    return (
        tx.where(F.col("transaction_timestamp").isNotNull())
        .select(month.alias("month"), (F.col("received_at") >= closes).alias("_late"), "received_at")
        .groupBy("month")
        .agg(
            _rows().alias("transaction_count"),
            count_where(F.col("_late")).cast("bigint").alias("late_count"),
            F.max("received_at").alias("last_received_at"),
        )
        .orderBy("month")
    )


AVG_APPROVED_AMOUNT_SQL = """
SELECT sum(transaction_amount)::DOUBLE / nullif(count(transaction_amount), 0) AS avg_transaction_amount
FROM transactions WHERE transaction_status = 'Approved'
"""

APPROVAL_RATE_SQL = """
SELECT (count(*) FILTER (WHERE transaction_status = 'Approved'))::DOUBLE / nullif(count(*), 0) AS approval_rate
FROM transactions
"""

REFUND_SHARE_SQL = """
SELECT (count(*) FILTER (WHERE transaction_status = 'Refunded'))::DOUBLE / nullif(count(*), 0) AS refund_percentage
FROM transactions
"""

MONTHLY_COUNT_SQL = """
SELECT date_trunc('month', transaction_timestamp)::TIMESTAMP AS month, count(*)::BIGINT AS transaction_count
FROM transactions GROUP BY 1 ORDER BY 1
"""

MONTHLY_NET_VALUE_SQL = """
SELECT date_trunc('month', transaction_timestamp)::TIMESTAMP AS month,
       sum(transaction_amount)::DECIMAL(20,2) AS net_transaction_value
FROM transactions WHERE transaction_status IN ('Approved', 'Refunded') GROUP BY 1 ORDER BY 1
"""

MONTHLY_FEES_SQL = """
SELECT date_trunc('month', transaction_timestamp)::TIMESTAMP AS month,
       sum(fee_amount)::DECIMAL(20,2) AS total_fee_revenue
FROM transactions GROUP BY 1 ORDER BY 1
"""

MONTHLY_REFUND_IMPACT_SQL = """
SELECT date_trunc('month', transaction_timestamp)::TIMESTAMP AS month,
       sum(transaction_amount) FILTER (WHERE transaction_status = 'Refunded')::DECIMAL(20,2) AS refund_impact,
       (sum(transaction_amount)
        - sum(transaction_amount) FILTER (WHERE transaction_status = 'Refunded'))::DECIMAL(21,2)
           AS net_value
FROM transactions GROUP BY 1 ORDER BY 1
"""

VALUE_BY_PAYMENT_METHOD_SQL = """
SELECT payment_method, sum(transaction_amount)::DECIMAL(20,2) AS total_transaction_value
FROM transactions WHERE transaction_status IN ('Approved', 'Refunded')
GROUP BY payment_method ORDER BY total_transaction_value DESC NULLS FIRST
"""

AVG_VALUE_BY_CHANNEL_SQL = """
SELECT transaction_channel,
       sum(transaction_amount)::DOUBLE / nullif(count(transaction_amount), 0) AS avg_transaction_value
FROM transactions WHERE transaction_status = 'Approved'
GROUP BY transaction_channel ORDER BY avg_transaction_value DESC NULLS FIRST
"""

EXECUTIVE_DASHBOARD_SQL = """
SELECT date_trunc('month', transaction_timestamp)::DATE AS month,
       count(*)::BIGINT AS number_of_transactions,
       sum(transaction_amount)::DECIMAL(20,2) AS total_transaction_value,
       sum(fee_amount)::DECIMAL(20,2) AS merchant_service_fee,
       sum(transaction_amount)::DOUBLE / nullif(count(transaction_amount), 0) AS avg_transaction_value,
       (count(*) FILTER (WHERE transaction_status = 'Approved'))::DOUBLE / count(*) AS approval_rate,
       (count(*) FILTER (WHERE transaction_status = 'Refunded'))::DOUBLE / count(*) AS refund_rate
FROM transactions GROUP BY 1 ORDER BY 1
"""

LATE_ARRIVAL_MONTHS_SQL = """
SELECT date_trunc('month', transaction_timestamp)::DATE AS month,
       count(*)::BIGINT AS transaction_count,
       (count(*) FILTER (WHERE received_at >= date_trunc('month', transaction_timestamp) + INTERVAL 1 MONTH))::BIGINT
           AS late_count,
       max(received_at) AS last_received_at
FROM transactions WHERE transaction_timestamp IS NOT NULL GROUP BY 1 ORDER BY 1
"""

PAYMENT_METHOD_PROFITABILITY_SQL = """
WITH s AS (
  SELECT date_trunc('month', transaction_timestamp)::DATE AS month, payment_method, count(*)::BIGINT AS approved_count,
         sum(transaction_amount)::DECIMAL(20,2) AS approved_value, sum(fee_amount)::DECIMAL(20,2) AS fee_revenue
  FROM transactions WHERE transaction_status = 'Approved' GROUP BY 1, 2
), c AS (SELECT *, (fee_revenue * 100)::HUGEINT AS f, (approved_value * 100)::HUGEINT AS v FROM s)
SELECT month, payment_method, approved_count, approved_value, fee_revenue,
       CASE WHEN v IS NULL OR v = 0 THEN NULL
            ELSE (sign(f) * sign(v) * ((2 * abs(f) * 1000000 + abs(v)) // (2 * abs(v))))::DECIMAL(38,0) / 1000000
       END::DECIMAL(38,6) AS fee_rate
FROM c ORDER BY month, payment_method
"""
