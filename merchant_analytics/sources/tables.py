"""Reading the payment tables from a folder of Parquet tables.

A *tables folder* holds one Parquet table per name (``merchants.parquet``,
``transactions.parquet`` ...).  Readers apply the explicit schema and never
trigger an action, so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from merchant_analytics.sources.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def scan_table(spark: SparkSession, tables_dir: str, name: str, columns: list[str]) -> DataFrame:
    """Read chosen columns of a table; only those columns are scanned."""
    return read_table(spark, tables_dir, name).select(*columns)


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.dir, name)

    @property
    def transactions(self) -> DataFrame:
        return self.read("transactions")

    @property
    def merchants(self) -> DataFrame:
        return self.read("merchants")

    @property
    def terminals(self) -> DataFrame:
        return self.read("terminals")

    @property
    def price_profiles(self) -> DataFrame:
        return self.read("price_profiles")

    @property
    def external_report(self) -> DataFrame:
        return self.read("external_profitability")

    @property
    def refund_notices(self) -> DataFrame:
        return self.read("refund_notices")
