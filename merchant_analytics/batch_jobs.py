"""Runnable writing jobs: each takes a session and a tables folder, writes, and returns a DataFrame.

The jobs read the Parquet tables of one folder and write their output to a
fresh folder under the session's checkpoint folder (``spark.checkpoint.dir``
on a cluster), never next to the input.  Each returns what it wrote, so the
caller can inspect or count it.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchant_analytics.plans import exports, loads, payment_database, profitability_jobs, report_ingest, upsert
from merchant_analytics.session import work_dir
from merchant_analytics.sources.schemas import MERCHANT_MONTHLY_PROFITABILITY
from merchant_analytics.sources.tables import Tables

SALT_SETTING = "spark.merchant_analytics.pseudonym_salt"
DEFAULT_SALT = "merchant-analytics"
LOG = logging.getLogger(__name__)


def _salt(spark: SparkSession) -> str:
    salt = spark.conf.get(SALT_SETTING, None)
    if salt is None:
        LOG.warning("%s is not set: pseudonyms made with the default salt can be guessed", SALT_SETTING)
    return salt or DEFAULT_SALT


def _reported(result: loads.LoadResult, table: str) -> loads.LoadResult:
    """A load's result, with its violations per rule written beside the table."""
    result.rule_counts.write.parquet(f"{table}-violations")
    return result


def load_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the merchants table as an incoming batch and load it into a new merchant table."""
    t = Tables(spark, tables_dir)
    table = work_dir(spark, "merchants")
    return _reported(loads.load_merchants(spark, t.merchants, table), table).summary


def load_terminals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    table = work_dir(spark, "terminals")
    return _reported(loads.load_terminals(spark, t.terminals, table, t.merchants), table).summary


def load_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    table = work_dir(spark, "transactions")
    return _reported(loads.load_transactions(spark, t.transactions, table, t.merchants, t.terminals), table).summary


def load_refund_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the refund notices into a new table if all are right; returns the violations per rule and column."""
    t = Tables(spark, tables_dir)
    table = work_dir(spark, "refund_notices")
    return _reported(loads.load_refund_notices(spark, t.refund_notices, table, t.transactions), table).rule_counts


def build_payment_database(
    spark: SparkSession, tables_dir: str, database: str = "payments", reset: bool = True
) -> DataFrame:
    """Store the rows that meet every constraint as tables of a catalog database; returns the counts per table."""
    t = Tables(spark, tables_dir)
    rows = {name: t.read(name) for name in payment_database.TABLES}
    return payment_database.build_payment_database(spark, rows, database, work_dir(spark, "payment_database"), reset)


def upsert_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the feed into an empty clean table; returns the clean table."""
    t = Tables(spark, tables_dir)
    table = work_dir(spark, "clean_transactions")
    return upsert.upsert_transactions(spark, t.transactions, t.merchants, t.terminals, table).target


def materialize_profitability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Materialise every month into a new table."""
    t = Tables(spark, tables_dir)
    table = work_dir(spark, "merchant_monthly_profitability")
    profitability_jobs.materialize_profitability(spark, t.transactions, t.price_profiles, table)
    return spark.read.parquet(table).select(*profitability_jobs.PROFITABILITY_COLUMNS)


def refresh_profitability_month(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Replace the calendar month before that of ``as_of``; by default the month of the latest transaction."""
    t = Tables(spark, tables_dir)
    if as_of is None:
        latest = t.transactions.agg(F.max("transaction_timestamp").cast("date").alias("day")).first()["day"]
        as_of = dt.date.today() if latest is None else latest.replace(day=28) + dt.timedelta(days=4)
    table = work_dir(spark, "merchant_monthly_profitability")
    return profitability_jobs.refresh_profitability_month(
        spark, t.transactions, t.price_profiles, table, as_of
    )


def backfill_profitability(
    spark: SparkSession,
    tables_dir: str,
    first_month: dt.date | None = None,
    last_month: dt.date | None = None,
) -> DataFrame:
    """Rebuild the profitability table month by month; by default over every month with transactions."""
    t = Tables(spark, tables_dir)
    if first_month is None or last_month is None:
        event_day = F.col("transaction_timestamp").cast("date")
        span = t.transactions.agg(F.min(event_day).alias("lo"), F.max(event_day).alias("hi")).first()
        if span["lo"] is None:
            return spark.createDataFrame([], MERCHANT_MONTHLY_PROFITABILITY)
        first_month = first_month or span["lo"].replace(day=1)
        last_month = last_month or span["hi"].replace(day=1)
    table = work_dir(spark, "merchant_monthly_profitability")
    return profitability_jobs.backfill_profitability(
        spark, t.transactions, t.price_profiles, table, first_month, last_month
    )


def build_price_profiles(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return exports.append_price_profiles(spark, t.merchants, work_dir(spark, "price_profiles"), as_of)


def write_rate_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return exports.write_rate_card(spark, t.merchants, work_dir(spark, "rate_card"))


def stage_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return exports.write_staged_transactions(
        spark, t.transactions, t.terminals, t.merchants, work_dir(spark, "staged_transactions")
    )


def export_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return exports.export_transactions_csv(spark, t.transactions, work_dir(spark, "transactions_csv"))


def pseudonym_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the pseudonym mapping of the report identities; returns the stored mapping."""
    t = Tables(spark, tables_dir)
    return report_ingest.write_pseudonym_mapping(
        spark, t.external_report, _salt(spark), work_dir(spark, "pseudonym_mapping")
    )


def ingest_external_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    # The mapping undoes the pseudonyms, so it has a folder of its own to guard.
    return report_ingest.ingest_external_report(
        spark,
        t.external_report,
        _salt(spark),
        work_dir(spark, "pseudonym_mapping"),
        work_dir(spark, "merchant_monthly_profitability_external"),
    )
