"""Exploration reports over the raw transaction feed.

Every report reads the rows as delivered: repeated rows count each time and
status text compares exactly, so a dirty ``approved`` is not ``Approved``.
Grouped sums are exact ``decimal(20,2)``; counts are ``bigint``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchant_analytics.functions.columns import (
    AMOUNT,
    APPROVED,
    DECLINED,
    EVENT_TIME,
    FEE,
    REFUNDED,
    STATUS,
    count_where,
    money_sum,
    status_is,
)


def preview_transactions(tx: DataFrame, n: int = 10) -> DataFrame:
    """Up to ``n`` table rows for a quick look; which rows is unspecified."""
    return tx.limit(n)


def preview_merchants(merchants: DataFrame, n: int = 10) -> DataFrame:
    """Up to ``n`` merchant rows for a quick look."""
    return merchants.limit(n)


def transaction_count(tx: DataFrame) -> DataFrame:
    """Rows of the feed, repeats included; 0 for an empty table."""
    return tx.agg(F.count(F.lit(1)).alias("transaction_count"))


def count_by_status(tx: DataFrame) -> DataFrame:
    """Rows per distinct status text (null is a group)."""
    return tx.groupBy(STATUS).agg(F.count(F.lit(1)).alias("transaction_count"))


def count_by_channel(tx: DataFrame) -> DataFrame:
    """Rows per distinct channel text (null is a group)."""
    return tx.groupBy("transaction_channel").agg(F.count(F.lit(1)).alias("transaction_count")).select(
        "transaction_count", "transaction_channel"
    )


def latest_transactions(tx: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest distinct (id, timestamp) pairs; a null timestamp counts as newest.

    A ``distinct`` over all pairs would shuffle every one to find ten.  The
    pairs sought have one of the ``n`` newest timestamps, so those are found
    first and only rows at these times are compared.
    """
    pairs = tx.select("transaction_id", EVENT_TIME)
    newest = tx.select(F.col(EVENT_TIME).alias("_time")).distinct().orderBy(F.col("_time").desc_nulls_first()).limit(n)
    return (
        pairs.join(F.broadcast(newest), F.col(EVENT_TIME).eqNullSafe(F.col("_time")), "left_semi")
        .distinct()
        .orderBy(F.col(EVENT_TIME).desc_nulls_first(), F.col("transaction_id").asc_nulls_first())
        .limit(n)
    )


def total_value(tx: DataFrame) -> DataFrame:
    """Sum of amounts over every status; null when no amount is present."""
    return tx.agg(money_sum(AMOUNT).alias("total_transaction_value"))


def total_fees(tx: DataFrame) -> DataFrame:
    """Sum of fees over every status; null when no fee is present."""
    return tx.agg(money_sum(FEE).alias("total_fee_revenue"))


def status_counts_wide(tx: DataFrame) -> DataFrame:
    """One row with the exact-status counts side by side, also for an empty table."""
    return tx.agg(
        count_where(status_is(APPROVED)).cast("bigint").alias("approved_cnt"),
        count_where(status_is(DECLINED)).cast("bigint").alias("declined_cnt"),
        count_where(status_is(REFUNDED)).cast("bigint").alias("refunded_cnt"),
    )


def value_by_status(tx: DataFrame) -> DataFrame:
    """Sum of amounts per status text, sorted by status."""
    return (
        tx.groupBy(STATUS)
        .agg(money_sum(AMOUNT).alias("total_transaction_value"))
        .orderBy(F.col(STATUS).asc_nulls_last())
    )


def fees_by_status(tx: DataFrame) -> DataFrame:
    """Sum of fees per status text, sorted by status."""
    return tx.groupBy(STATUS).agg(money_sum(FEE).alias("total_fee_revenue")).orderBy(F.col(STATUS).asc_nulls_last())


TRANSACTION_COUNT_SQL = "SELECT count(*)::BIGINT AS transaction_count FROM transactions"

COUNT_BY_STATUS_SQL = """
SELECT transaction_status, count(*)::BIGINT AS transaction_count
FROM transactions GROUP BY transaction_status
"""

COUNT_BY_CHANNEL_SQL = """
SELECT count(*)::BIGINT AS transaction_count, transaction_channel
FROM transactions GROUP BY transaction_channel
"""

TOTAL_VALUE_SQL = "SELECT sum(transaction_amount)::DECIMAL(20,2) AS total_transaction_value FROM transactions"

TOTAL_FEES_SQL = "SELECT sum(fee_amount)::DECIMAL(20,2) AS total_fee_revenue FROM transactions"

STATUS_COUNTS_WIDE_SQL = """
SELECT count(*) FILTER (WHERE transaction_status = 'Approved')::BIGINT AS approved_cnt,
       count(*) FILTER (WHERE transaction_status = 'Declined')::BIGINT AS declined_cnt,
       count(*) FILTER (WHERE transaction_status = 'Refunded')::BIGINT AS refunded_cnt
FROM transactions
"""

VALUE_BY_STATUS_SQL = """
SELECT transaction_status, sum(transaction_amount)::DECIMAL(20,2) AS total_transaction_value
FROM transactions GROUP BY transaction_status ORDER BY transaction_status
"""

FEES_BY_STATUS_SQL = """
SELECT transaction_status, sum(fee_amount)::DECIMAL(20,2) AS total_fee_revenue
FROM transactions GROUP BY transaction_status ORDER BY transaction_status
"""

LATEST_TRANSACTIONS_SQL = """
SELECT DISTINCT transaction_id, transaction_timestamp FROM transactions
ORDER BY transaction_timestamp DESC NULLS FIRST, transaction_id NULLS FIRST LIMIT 10
"""
