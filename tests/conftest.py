"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["merchants", "terminals", "price_profiles", "transactions", "external_profitability", "refund_notices"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("merchant-analytics-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ma-tests-"))
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="ma-scratch-")


@pytest.fixture(scope="session")
def skewed_tables(spark, scratch):
    """The sf0.01 tables with one merchant made to hold about half of all transactions.

    The extra rows are copies of other merchants' rows moved to the busiest
    merchant and one of its terminals, with new ids, so every query sees a
    single hot key of the size real feeds can have.
    """
    from pyspark.sql import functions as F

    source = tables_dir("sf0.01")
    folder = os.path.join(scratch, "skewed")
    for t in TABLES:
        if t != "transactions":
            spark.read.parquet(os.path.join(source, f"{t}.parquet")).write.parquet(os.path.join(folder, f"{t}.parquet"))
    tx = spark.read.parquet(os.path.join(source, "transactions.parquet"))
    busy = tx.groupBy("merchant_id").count().orderBy(F.col("count").desc()).first()["merchant_id"]
    terminal = tx.where(F.col("merchant_id") == busy).select("terminal_id").first()["terminal_id"]
    moved = tx.where(F.col("merchant_id") != busy).withColumns(
        {
            "merchant_id": F.lit(busy),
            "terminal_id": F.lit(terminal),
            "transaction_id": F.expr("uuid()"),
        }
    )
    tx.unionByName(moved).write.parquet(os.path.join(folder, "transactions.parquet"))
    return folder
