"""Refund matching, settlement, repeated charges, the refund notice load, the catalog database and churn risk."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from merchant_analytics import reports
from merchant_analytics.operators import refunds, settlement
from merchant_analytics.operators.decline_model import area_under_roc
from merchant_analytics.plans import loads, payment_database
from merchant_analytics.sources.schemas import REFUND_NOTICES_TEXT, TRANSACTIONS_FEED
from merchant_analytics.sources.tables import Tables


def feed(spark, *rows):
    """Made-up feed rows from (id, merchant, status, amount, fee, day of March 2025, minute, day of arrival)."""
    full = [
        (i, m, "t", "Visa", "InPerson", dt.datetime(2025, 3, day, 12, minute), D(amount), None, D(fee), status, dt.datetime(2025, 3, seen, 13))
        for i, m, status, amount, fee, day, minute, seen in rows
    ]
    return spark.createDataFrame(full, TRANSACTIONS_FEED)


def test_refund_outcomes(spark):
    tx = feed(
        spark,
        ("s1", "a", "Approved", "10.00", "0", 5, 0, 5),
        ("s2", "a", "Approved", "10.00", "0", 5, 0, 5),
        ("s3", "b", "Declined", "10.00", "0", 5, 0, 5),
        *[(f"r{n}", "a", "Refunded", "-6.00", "0", 2 if n == 5 else 9, 0, 9) for n in range(1, 8)],
        ("r8", "b", "Refunded", "-1.00", "0", 9, 0, 9),
    )
    # Made-up notices: r1 and r2 together refund more than s1 cost, r4 names nothing and r7 has no notice.
    pairs = [("r1", "s1"), ("r2", "s1"), ("r2", "s1"), ("r3", "s3"), ("r4", None), ("r5", "s2"), ("r6", "gone"), ("r8", "s2")]
    notices = spark.createDataFrame([(r, s, None, None) for r, s in pairs], REFUND_NOTICES_TEXT)
    found = {r.refund_transaction_id: r.outcome for r in refunds.refund_reconciliation(tx, notices).collect()}
    assert found == {
        "r1": "over_refunded", "r2": "over_refunded", "r3": "not_approved", "r4": "unlinked",
        "r5": "early", "r6": "unknown", "r7": "unlinked", "r8": "other_merchant",
    }
    exposure = {r.merchant_id: (r.approved_value, r.refunded_value, r.exposure) for r in refunds.chargeback_exposure(tx, notices).collect()}
    assert exposure == {"a": (D("20.00"), D("19.00"), D("0.9500"))}


def test_debts_are_carried_until_made_up_for(spark):
    tx = feed(
        spark,
        ("x", "a", "Approved", "10.00", "1.00", 1, 0, 1),
        ("x", "a", "Approved", "10.00", "1.00", 1, 0, 1),
        ("x", "a", "Declined", "10.00", "1.00", 1, 0, 2),
        ("y", "a", "Approved", "5.00", "0.00", 3, 0, 3),
        ("z", "a", "Approved", "7.00", "0.00", 4, 0, 4),
    )
    rows = settlement.daily_settlement(tx).orderBy("settlement_date").collect()
    assert [(r.opening_balance, r.net_amount, r.payout, r.closing_balance) for r in rows] == [
        (D("0.00"), D("9.00"), D("9.00"), D("0.00")),
        (D("0.00"), D("-9.00"), D("0.00"), D("-9.00")),
        (D("-9.00"), D("5.00"), D("0.00"), D("-4.00")),
        (D("-4.00"), D("7.00"), D("3.00"), D("0.00")),
    ]


def test_charges_repeated_across_midnight(spark):
    rows = feed(spark, *[(i, "a", "Approved", "9.90", "0", 1, 0, 1) for i in "pqrs"])
    times = {"p": (5, 23, 55), "q": (6, 0, 5), "r": (6, 0, 15), "s": (6, 0, 26)}
    at = F.create_map(*[F.lit(x) for i, (d, h, m) in times.items() for x in (i, dt.datetime(2025, 3, d, h, m))])
    tx = rows.withColumn("transaction_timestamp", at[F.col("transaction_id")].cast("timestamp_ntz"))
    found = settlement.duplicate_charges(tx).select("transaction_id", "previous_transaction_id").collect()
    assert sorted(map(tuple, found)) == [("q", "p"), ("r", "q")]


def test_malformed_notices_are_counted_and_right_ones_stored(spark):
    ids = [f"00000000-0000-4000-8000-00000000000{n}" for n in range(6)]
    known = spark.createDataFrame([(i,) for i in ids], "transaction_id string")
    # Made-up notices with deliberately malformed dates, amounts and ids.
    good = [(ids[0], ids[1], "2025-03-01", "12.5"), (ids[2], None, "2024-02-29", "-3")]
    bad = [
        (ids[0], "x", "2025-02-30", "$5.00"),
        (ids[3], ids[1] + "\n", "01/02/2025", "123456789.00"),
        (ids[4], ids[5], None, ""),
        (ids[5], ids[5], "0000-01-01", "1.234"),
    ]
    frame = lambda rows: spark.createDataFrame(rows, REFUND_NOTICES_TEXT)
    target = os.path.join(tempfile.mkdtemp(prefix="ma-notices-"), "t")
    counts = loads.load_refund_notices(spark, frame(good + bad), target, known).rule_counts.collect()
    assert {(r.rule, r.column_name): r.violations for r in counts} == {
        ("not_null", "refund_transaction_id"): 0,
        ("not_null", "refund_date"): 1,
        ("not_null", "refund_amount"): 0,
        ("type", "refund_transaction_id"): 0,
        ("type", "original_transaction_id"): 2,
        ("type", "refund_date"): 3,
        ("type", "refund_amount"): 4,
        ("primary_key", "refund_transaction_id"): 1,
        ("foreign_key", "refund_transaction_id"): 0,
        ("foreign_key", "original_transaction_id"): 2,
    }
    assert not os.path.exists(target)
    assert loads.load_refund_notices(spark, frame(good), target, known).summary.first().rows_after == 2
    stored = spark.read.parquet(target).orderBy("refund_date").collect()
    assert [(r.refund_date, r.refund_amount) for r in stored] == [(dt.date(2024, 2, 29), D("-3.00")), (dt.date(2025, 3, 1), D("12.50"))]


def test_database_holds_only_valid_rows(spark):
    t = Tables(spark, tables_dir("sf0.001"))
    rows = {name: t.read(name) for name in payment_database.TABLES}
    folder = lambda: os.path.join(tempfile.mkdtemp(prefix="ma-database-"), "db")
    for _ in range(2):
        counts = {r.table_name: r for r in payment_database.build_payment_database(spark, rows, "payments_test", folder()).collect()}
    for name, r in counts.items():
        assert r.rows_stored + r.rows_invalid + r.rows_orphaned + r.rows_superseded == rows[name].count()
        assert spark.table(f"payments_test.{name}").count() == r.rows_stored
    stored = spark.table("payments_test.transactions")
    assert stored.count() == stored.select("transaction_id").distinct().count()
    assert stored.join(spark.table("payments_test.terminals"), "terminal_id", "left_anti").isEmpty()
    assert spark.table("payments_test.merchant_monthly_profitability").isEmpty()
    with pytest.raises(payment_database.TableExistsError):
        payment_database.build_payment_database(spark, rows, "payments_test", folder(), reset=False)


def test_churn_is_foretold_at_least_as_well_as_by_sales(spark):
    path = tables_dir("sf0.1")
    found = reports.churn_risk(spark, path).cache()
    tx = Tables(spark, path).transactions
    base = F.month("transaction_timestamp").between(7, 9) & (F.col("transaction_status") == "Approved")
    sales = tx.where(base).groupBy("merchant_id").agg(F.count_distinct("transaction_id").alias("sales"))
    both = found.join(sales, "merchant_id").withColumn("fewer", -F.col("sales"))
    assert found.where(~F.col("churn_probability").between(0, 1)).isEmpty()
    assert area_under_roc(both, "churn_probability", "churned") >= area_under_roc(both, "fewer", "churned") - 0.02
