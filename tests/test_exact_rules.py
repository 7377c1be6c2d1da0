"""Small worked cases for writers of the clean table, loads out of a shuffle, and limits met exactly."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import tables_dir

from merchant_analytics.functions.validation import bad_uuid
from merchant_analytics.operators import trends
from merchant_analytics.plans import loads, upsert
from merchant_analytics.plans.clean_table import read_clean_table
from merchant_analytics.sources.tables import Tables
from merchant_analytics.streaming import clean_load


@pytest.fixture
def table():
    return os.path.join(tempfile.mkdtemp(prefix="ma-clean-"), "table")


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_invalid_feeds_and_reruns_lose_nothing(spark, table):
    t = Tables(spark, tables_dir("sf0.001"))
    # Made-up faults: three feed rows without their amount.
    invalid = t.transactions.orderBy("transaction_id", "received_at").limit(3)
    invalid = invalid.withColumn("transaction_amount", F.lit(None).cast("decimal(10,2)"))
    merge = lambda feed: upsert.upsert_transactions(spark, feed, t.merchants, t.terminals, table).counts.first()
    quarantined = lambda: spark.read.parquet(os.path.join(table, "quarantine")).count()
    first = merge(invalid)
    assert (first.inserted, first.updated) == (0, 0) and first.quarantined == quarantined() > 0
    merge(t.transactions)
    stored, apart = rows_of(read_clean_table(spark, table)), quarantined()
    assert apart >= first.quarantined
    assert tuple(merge(t.transactions)) == (0, 0, 0)
    assert rows_of(read_clean_table(spark, table)) == stored and quarantined() == apart


def test_stream_on_an_upserted_table_keeps_its_rows(spark, table):
    t = Tables(spark, tables_dir("sf0.001"))
    feed = tempfile.mkdtemp(prefix="ma-feed-")
    half = F.crc32(F.col("transaction_id").cast("binary")) % 2 == 0
    t.transactions.where(half).write.mode("append").parquet(feed)
    upsert.upsert_transactions(spark, t.transactions.where(~half), t.merchants, t.terminals, table)
    clean_load.stream_clean_load(spark, feed, t.merchants, t.terminals, table, tempfile.mkdtemp(prefix="ma-ckpt-"))
    valid, _ = upsert.split_valid(t.transactions, t.merchants, t.terminals)
    assert read_clean_table(spark, table).count() == valid.select("transaction_id").distinct().count()


def test_rows_out_of_a_shuffle_break_no_key_rule(spark):
    batch = spark.range(20000).select(F.format_string("00000000-0000-4000-8000-%012d", "id").alias("merchant_id"))
    shuffled = batch.groupBy("merchant_id").count().drop("count")
    spec = loads.MERCHANT_SPEC
    flagged, _ = loads.flag_violations(loads.conform_to_schema(shuffled, spec), spec, batch.limit(0), {})
    assert flagged.where(F.col("`primary_key:merchant_id`")).count() == 0


def test_ratios_at_the_limits_are_no_anomalies(spark):
    values = {"a": ["0.10", "0.20", "0.30", "0.10"], "b": ["0.10", "0.20", "0.30", "0.40"], "c": ["1", "1", "1", "2.01"], "d": ["1", "1", "1", "0.49"]}
    rows = [(m, datetime(2025, i + 1, 5), Decimal(v), "Approved") for m, vs in values.items() for i, v in enumerate(vs)]
    tx = spark.createDataFrame(rows, "merchant_id string, transaction_timestamp timestamp_ntz, transaction_amount decimal(10,2), transaction_status string")
    assert {(r.merchant_id, r.direction) for r in trends.volume_anomalies(tx).collect()} == {("c", "spike"), ("d", "drop")}


def test_an_id_with_a_line_break_is_no_id(spark):
    good = "00000000-0000-4000-8000-000000000001"
    rows = spark.createDataFrame([(good,), (good + "\n",)], "x string")
    assert [r[0] for r in rows.select(bad_uuid(F.col("x"))).collect()] == [False, True]
