"""Streaming jobs: final results equal the batch answers, also after a stop and restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from merchant_analytics.functions.columns import month_start
from merchant_analytics.plans import clean_table, upsert
from merchant_analytics.streaming import clean_load, hourly_rates, monthly_totals
from merchant_analytics.sources.schemas import TRANSACTIONS_FEED
from merchant_analytics.sources.tables import Tables


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def feed_parts(spark):
    """The sf0.01 feed split into four files in arrival order, as a growing feed folder would hold it."""
    t = Tables(spark, tables_dir("sf0.01"))
    tx = t.transactions
    with_order = tx.withColumn("_u", F.unix_micros(F.col("received_at").cast("timestamp")))
    q = with_order.approxQuantile("_u", [0.25, 0.5, 0.75], 0.0)
    bounds = [None, *q, None]
    root = tempfile.mkdtemp(prefix="ma-feed-")
    parts = []
    for i in range(4):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (F.col("_u") > bounds[i])
        if bounds[i + 1] is not None:
            cond = cond & (F.col("_u") <= bounds[i + 1])
        path = os.path.join(root, f"part{i}")
        with_order.where(cond).drop("_u").coalesce(1).write.parquet(path)
        parts.append(path)
    return t, parts


def feed_folder(parts, upto):
    """A feed folder holding the first ``upto`` parts (hard links, so no data is copied)."""
    folder = tempfile.mkdtemp(prefix="ma-stream-in-")
    for i, part in enumerate(parts[:upto]):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), os.path.join(folder, f"{i:03d}-{name}"))
    return folder


def grow(folder, parts, upto):
    for i, part in enumerate(parts[:upto]):
        for name in os.listdir(part):
            target = os.path.join(folder, f"{i:03d}-{name}")
            if name.endswith(".parquet") and not os.path.exists(target):
                os.link(os.path.join(part, name), target)


def test_clean_load_survives_restart_and_equals_batch_upsert(spark, feed_parts):
    t, parts = feed_parts
    feed = feed_folder(parts, 2)
    out = tempfile.mkdtemp(prefix="ma-stream-out-")
    target, ckpt = os.path.join(out, "table"), os.path.join(out, "ckpt")
    clean_load.stream_clean_load(spark, feed, t.merchants, t.terminals, target, ckpt, max_files_per_trigger=1)
    grow(feed, parts, 4)
    result = clean_load.stream_clean_load(spark, feed, t.merchants, t.terminals, target, ckpt, max_files_per_trigger=1)
    valid, quarantined = upsert.split_valid(t.transactions, t.merchants, t.terminals)
    assert multiset(result) == multiset(clean_table.latest_per_id(valid))
    assert clean_load.read_quarantine(spark, target).count() == quarantined.count()


def test_replayed_batch_does_not_double(spark, feed_parts):
    t, parts = feed_parts
    feed = feed_folder(parts, 4)
    out = tempfile.mkdtemp(prefix="ma-stream-out-")
    target, ckpt = os.path.join(out, "table"), os.path.join(out, "ckpt")
    clean_load.stream_clean_load(spark, feed, t.merchants, t.terminals, target, ckpt, max_files_per_trigger=2)
    # Forget that the last batch was committed: the restart replays it.
    commits = sorted(int(n) for n in os.listdir(os.path.join(ckpt, "commits")) if n.isdigit())
    for name in (str(commits[-1]), f".{commits[-1]}.crc"):
        path = os.path.join(ckpt, "commits", name)
        if os.path.exists(path):
            os.remove(path)
    result = clean_load.stream_clean_load(spark, feed, t.merchants, t.terminals, target, ckpt, max_files_per_trigger=2)
    valid, quarantined = upsert.split_valid(t.transactions, t.merchants, t.terminals)
    assert multiset(result) == multiset(clean_table.latest_per_id(valid))
    assert clean_load.read_quarantine(spark, target).count() == quarantined.count()


def test_monthly_totals_follow_corrections_across_restarts(spark, feed_parts):
    t, parts = feed_parts
    feed = feed_folder(parts, 1)
    out = tempfile.mkdtemp(prefix="ma-stream-out-")
    target, ckpt = os.path.join(out, "table"), os.path.join(out, "ckpt")
    monthly_totals.stream_monthly_totals(spark, feed, target, ckpt, max_files_per_trigger=1)
    grow(feed, parts, 4)
    result = monthly_totals.stream_monthly_totals(spark, feed, target, ckpt, max_files_per_trigger=1)
    tx = t.transactions
    latest = tx.groupBy("transaction_id").agg(F.max(F.struct("received_at", *[c for c in tx.columns if c not in ("transaction_id", "received_at")])).alias("r")).select("r.*")
    expected = (
        latest.where(F.col("transaction_status") == "Approved")
        .groupBy("merchant_id", month_start().alias("month"))
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.sum("transaction_amount").cast("decimal(20,2)").alias("total_transaction_value"),
            F.sum("fee_amount").cast("decimal(20,2)").alias("total_fee"),
        )
    )
    assert multiset(result) == multiset(expected)


def test_hourly_rates_count_late_rows_once(spark, feed_parts):
    t, parts = feed_parts
    feed = feed_folder(parts, 3)
    out = tempfile.mkdtemp(prefix="ma-stream-out-")
    target, ckpt = os.path.join(out, "table"), os.path.join(out, "ckpt")
    hourly_rates.stream_hourly_rates(spark, feed, target, ckpt, max_files_per_trigger=1)
    grow(feed, parts, 4)
    result = hourly_rates.stream_hourly_rates(spark, feed, target, ckpt, max_files_per_trigger=1)
    rows = t.transactions.where(F.col("transaction_timestamp").isNotNull()).dropDuplicates(["transaction_id", "received_at"])
    hour = F.date_trunc("hour", F.col("transaction_timestamp").cast("timestamp")).cast("timestamp_ntz")
    expected = rows.groupBy(hour.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("transaction_status") == "Approved").alias("a")
    )
    got = {r.window_start: (r.transaction_count, r.approved_count, r.approval_rate) for r in result.collect()}
    want = {r.window_start: (r.n, r.a, r.a / r.n) for r in expected.collect()}
    assert got == want
    assert all((r.window_end - r.window_start).total_seconds() == 3600 for r in result.collect())


def test_feed_schema_is_the_staged_feed():
    assert TRANSACTIONS_FEED.fieldNames()[-1] == "received_at"


def test_monthly_totals_replayed_batch_does_not_double(spark, feed_parts):
    t, parts = feed_parts
    feed = feed_folder(parts, 4)
    out = tempfile.mkdtemp(prefix="ma-stream-out-")
    target, ckpt = os.path.join(out, "table"), os.path.join(out, "ckpt")
    first = multiset(monthly_totals.stream_monthly_totals(spark, feed, target, ckpt, max_files_per_trigger=1))
    commits = sorted(int(n) for n in os.listdir(os.path.join(ckpt, "commits")) if n.isdigit())
    for name in (str(commits[-1]), f".{commits[-1]}.crc"):
        path = os.path.join(ckpt, "commits", name)
        if os.path.exists(path):
            os.remove(path)
    again = monthly_totals.stream_monthly_totals(spark, feed, target, ckpt, max_files_per_trigger=1)
    assert multiset(again) == first


def test_monthly_totals_retract_a_reversed_transaction(spark):
    # Made-up feed: two approvals, then the reversal of the first in a later file.
    first = [
        ("t1", "m1", "x", "Visa", "InPerson", dt.datetime(2025, 3, 1, 10), D("10.00"), None, D("0.07"), "Approved", dt.datetime(2025, 3, 1, 10, 1)),
        ("t2", "m1", "x", "Visa", "InPerson", dt.datetime(2025, 3, 2, 10), D("5.00"), None, D("0.04"), "Approved", dt.datetime(2025, 3, 2, 10, 1)),
    ]
    reversal = [("t1", "m1", "x", "Visa", "InPerson", dt.datetime(2025, 3, 1, 10), D("10.00"), None, D("0.07"), "Declined", dt.datetime(2025, 3, 9))]
    staging = tempfile.mkdtemp(prefix="ma-stream-parts-")
    parts = []
    for i, rows in enumerate([first, reversal]):
        path = os.path.join(staging, f"part{i}")
        spark.createDataFrame(rows, TRANSACTIONS_FEED).coalesce(1).write.parquet(path)
        parts.append(path)
    feed = feed_folder(parts, 1)
    out = tempfile.mkdtemp(prefix="ma-stream-out-")
    target, ckpt = os.path.join(out, "table"), os.path.join(out, "ckpt")
    before = monthly_totals.stream_monthly_totals(spark, feed, target, ckpt).collect()
    assert [(r.transaction_count, r.total_transaction_value) for r in before] == [(2, D("15.00"))]
    grow(feed, parts, 2)
    after = monthly_totals.stream_monthly_totals(spark, feed, target, ckpt).collect()
    assert [(r.transaction_count, r.total_transaction_value, r.total_fee) for r in after] == [(1, D("5.00"), D("0.04"))]


def test_compacted_clean_table_reads_the_same(spark, feed_parts):
    t, parts = feed_parts
    feed = feed_folder(parts, 2)
    out = tempfile.mkdtemp(prefix="ma-stream-out-")
    target, ckpt = os.path.join(out, "table"), os.path.join(out, "ckpt")
    clean_load.stream_clean_load(spark, feed, t.merchants, t.terminals, target, ckpt, max_files_per_trigger=1)
    first = os.path.join(out, "snapshot-1")
    upto = clean_table.compact_clean_table(spark, target, first)
    assert multiset(clean_table.read_clean_table(spark, target, first)) == multiset(clean_table.read_clean_table(spark, target))
    grow(feed, parts, 4)
    result = clean_load.stream_clean_load(spark, feed, t.merchants, t.terminals, target, ckpt, max_files_per_trigger=1)
    second = os.path.join(out, "snapshot-2")
    assert max(clean_table.compact_clean_table(spark, target, second, first).values()) > max(upto.values())
    expected = multiset(result)
    assert multiset(clean_table.read_clean_table(spark, target, first)) == expected
    assert multiset(clean_table.read_clean_table(spark, target, second)) == expected


def test_streams_over_an_empty_feed_return_empty_results(spark, feed_parts):
    t, _ = feed_parts
    feed = tempfile.mkdtemp(prefix="ma-stream-empty-")
    out = tempfile.mkdtemp(prefix="ma-stream-out-")
    clean = clean_load.stream_clean_load(
        spark, feed, t.merchants, t.terminals, os.path.join(out, "a"), os.path.join(out, "ca")
    )
    totals = monthly_totals.stream_monthly_totals(spark, feed, os.path.join(out, "b"), os.path.join(out, "cb"))
    hourly = hourly_rates.stream_hourly_rates(spark, feed, os.path.join(out, "c"), os.path.join(out, "cc"))
    assert clean.count() == totals.count() == hourly.count() == 0


def test_hourly_rates_replayed_batch_does_not_double(spark, feed_parts):
    t, parts = feed_parts
    feed = feed_folder(parts, 4)
    out = tempfile.mkdtemp(prefix="ma-stream-out-")
    target, ckpt = os.path.join(out, "table"), os.path.join(out, "ckpt")
    first = multiset(hourly_rates.stream_hourly_rates(spark, feed, target, ckpt, max_files_per_trigger=1))
    commits = sorted(int(n) for n in os.listdir(os.path.join(ckpt, "commits")) if n.isdigit())
    for name in (str(commits[-1]), f".{commits[-1]}.crc"):
        path = os.path.join(ckpt, "commits", name)
        if os.path.exists(path):
            os.remove(path)
    again = hourly_rates.stream_hourly_rates(spark, feed, target, ckpt, max_files_per_trigger=1)
    assert multiset(again) == first
