"""Runnable streaming jobs over a tables folder.

Each job reads the folder's transaction table as a stream with an
available-now trigger (process everything present, then stop), keeps its
checkpoint and output in a fresh folder under the session's checkpoint
folder, and returns the final result.  Run with a processing-time trigger
(the ``start_*`` functions) to keep a job running as files arrive.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from merchant_analytics.session import work_dir
from merchant_analytics.sources.tables import Tables, table_path
from merchant_analytics.streaming.clean_load import stream_clean_load
from merchant_analytics.streaming.hourly_rates import stream_hourly_rates
from merchant_analytics.streaming.monthly_totals import stream_monthly_totals


def stream_load_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    root = work_dir(spark, "stream_clean_transactions")
    return stream_clean_load(
        spark,
        table_path(tables_dir, "transactions"),
        t.merchants,
        t.terminals,
        os.path.join(root, "table"),
        os.path.join(root, "checkpoint"),
    )


def stream_merchant_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_dir(spark, "stream_monthly_totals")
    return stream_monthly_totals(
        spark, table_path(tables_dir, "transactions"), os.path.join(root, "table"), os.path.join(root, "checkpoint")
    )


def stream_hourly_approval_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_dir(spark, "stream_hourly_rates")
    return stream_hourly_rates(
        spark, table_path(tables_dir, "transactions"), os.path.join(root, "table"), os.path.join(root, "checkpoint")
    )
