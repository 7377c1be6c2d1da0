"""Materialising the merchant monthly profitability table.

The table is a Parquet folder partitioned by ``month``.  Three jobs keep it:

* :func:`materialize_profitability` builds every month and appends it, but
  refuses to write anything when a merchant and month is already stored;
* :func:`refresh_profitability_month` recomputes the last completed calendar
  month before a date and replaces exactly that month's partition, also
  when the month has no rows any more;
* :func:`backfill_profitability` rebuilds a range month by month and records
  each finished month, so a restart resumes at the first month not done.

A month is selected with a half-open range on the event timestamp, which
Spark pushes down to the Parquet scan; ``trunc(ts) = month`` would not be.

A merchant's month takes the price profile in force at its end, so the table
has one row per merchant and month, also when the pricing model changed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchant_analytics.functions.columns import EVENT_TIME, month_start
from merchant_analytics.operators.profitability import PROFITABILITY_COLUMNS, profitability_at_month_end
from merchant_analytics.session import checkpoint_root
from merchant_analytics.sources.files import read_parquet_or_empty
from merchant_analytics.sources.schemas import MERCHANT_MONTHLY_PROFITABILITY

PROGRESS_DIR = "_backfill_progress"


class RepeatedKeyError(RuntimeError):
    """The profitability table key (merchant_id, month) would repeat."""


def month_range(first_day: dt.date) -> F.Column:
    """Half-open event-time range of one calendar month."""
    start = dt.datetime(first_day.year, first_day.month, 1)
    end = dt.datetime(first_day.year + (first_day.month == 12), first_day.month % 12 + 1, 1)
    return (F.col(EVENT_TIME) >= F.lit(start).cast("timestamp_ntz")) & (
        F.col(EVENT_TIME) < F.lit(end).cast("timestamp_ntz")
    )


def previous_month(as_of: dt.date) -> dt.date:
    first = as_of.replace(day=1)
    return (first - dt.timedelta(days=1)).replace(day=1)


def _check_keys(rows: DataFrame, stored: DataFrame) -> None:
    """Raise when a merchant and month of ``rows`` is already stored."""
    collisions = rows.join(stored.select("merchant_id", "month"), ["merchant_id", "month"], "left_semi").count()
    if collisions:
        raise RepeatedKeyError(f"profitability key would repeat: {collisions} keys already stored")


def _stored(spark: SparkSession, table_path: str) -> DataFrame:
    return read_parquet_or_empty(spark, table_path, MERCHANT_MONTHLY_PROFITABILITY)


def _computed_once(rows: DataFrame) -> DataFrame:
    """The merchant-month rows, written down since the key check, the write and the caller all read them."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_profitability(
    spark: SparkSession, tx: DataFrame, price_profiles: DataFrame, table_path: str
) -> DataFrame:
    """Build all months and append them, or fail without writing if a merchant and month is already stored."""
    rows = _computed_once(profitability_at_month_end(tx, price_profiles))
    _check_keys(rows, _stored(spark, table_path))
    rows.write.mode("append").partitionBy("month").parquet(table_path)
    return rows


def _partition_path(table_path: str, month: dt.date) -> str:
    return f"{table_path.rstrip('/')}/month={month.isoformat()}"


def replace_month(
    spark: SparkSession, tx: DataFrame, price_profiles: DataFrame, table_path: str, month: dt.date
) -> DataFrame:
    """Recompute one month and replace exactly its partition."""
    rows = _computed_once(profitability_at_month_end(tx, price_profiles, month_filter=month_range(month)))
    rows.drop("month").write.mode("overwrite").parquet(_partition_path(table_path, month))
    return rows.select(*PROFITABILITY_COLUMNS)


def refresh_profitability_month(
    spark: SparkSession, tx: DataFrame, price_profiles: DataFrame, table_path: str, as_of: dt.date
) -> DataFrame:
    """Replace the partition of the calendar month before the month of ``as_of``; returns its new rows."""
    return replace_month(spark, tx, price_profiles, table_path, previous_month(as_of))


def months_present(first: dt.date, last: dt.date, *tables: DataFrame) -> list[dt.date]:
    """Months from that of ``first`` to that of ``last`` that occur in a ``month`` column of the tables."""
    found = {r["month"] for t in tables for r in t.select("month").distinct().collect()}
    return sorted(m for m in found if m is not None and first.replace(day=1) <= m <= last)


def finished_months(spark: SparkSession, table_path: str) -> set[dt.date]:
    """Months recorded as done by earlier backfill runs (one tiny file per month)."""
    done = read_parquet_or_empty(spark, f"{table_path.rstrip('/')}/{PROGRESS_DIR}", "month date")
    return {r["month"] for r in done.collect()}


def backfill_profitability(
    spark: SparkSession,
    tx: DataFrame,
    price_profiles: DataFrame,
    table_path: str,
    first_month: dt.date,
    last_month: dt.date,
) -> DataFrame:
    """Rebuild each month of the range in order, recording progress; returns the range's stored rows.

    Only months with transactions or stored rows are visited.
    A month recorded as done is skipped, so a restart resumes after the last
    finished month.
    """
    done = finished_months(spark, table_path)
    traded = tx.select(month_start().alias("month"))
    for month in months_present(first_month, last_month, traded, _stored(spark, table_path)):
        if month in done:
            continue
        replace_month(spark, tx, price_profiles, table_path, month)
        marker = spark.createDataFrame([(month,)], "month date")
        marker.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/{PROGRESS_DIR}/done={month.isoformat()}")
    stored = _stored(spark, table_path)
    lo, hi = first_month.replace(day=1), last_month.replace(day=1)
    return stored.where((F.col("month") >= F.lit(lo)) & (F.col("month") <= F.lit(hi))).select(*PROFITABILITY_COLUMNS)
