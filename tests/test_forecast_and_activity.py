"""Sales forecasts against plain loops and their quality bar, and active merchants from daily summaries."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal as D

import pytest

from conftest import duck_for, tables_dir
from merchant_analytics import reports
from merchant_analytics.operators import active_days, forecast
from merchant_analytics.sources.schemas import TRANSACTIONS_FEED


def sale(i, merchant, when, amount, status="Approved"):
    return (str(i), merchant, "t", "Visa", "InPerson", when, amount, None, None, status, dt.datetime(2026, 1, 1))


def test_forecast_of_small_histories(spark):
    day = lambda month: dt.datetime(2025, month, 3)
    rows = [sale(1, "a", day(1), D(100)), sale(2, "a", day(3), D(50)), sale(3, "b", day(5), D(10)), sale(4, None, day(5), D(1)), sale(5, "c", day(6), None), sale(6, "a", None, D(1))]
    got = {(r.merchant_id, r.month.month): r for r in forecast.sales_forecast(spark.createDataFrame(rows, TRANSACTIONS_FEED), weight=0.25).collect()}
    # Before April: 100, 0 and 50 count alike; later months weigh a quarter.
    assert set(got) == {("a", 4), ("a", 5), ("a", 6), ("a", 7), ("b", 6), ("b", 7), ("c", 7)}
    assert got["a", 4].forecast == pytest.approx(50) and got["a", 5].forecast == pytest.approx(37.5)
    assert got["a", 4].actual_value == 0 and got["a", 7].actual_value is None and got["b", 6].forecast == 10
    assert all(r.low <= r.forecast <= r.high for r in got.values())
    assert forecast.sales_forecast(spark.createDataFrame([], TRANSACTIONS_FEED)).count() == 0


def test_forecast_beats_the_month_before(spark):
    path = tables_dir("sf0.1")
    rows = reports.sales_forecast(spark, path).where("actual_value IS NOT NULL").collect()
    monthly = defaultdict(D)
    for merchant, month, value in duck_for(path).execute("""
        SELECT merchant_id, date_trunc('month', transaction_timestamp)::DATE, sum(transaction_amount)
        FROM (SELECT * FROM transactions QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC) = 1)
        WHERE transaction_status = 'Approved' AND merchant_id IS NOT NULL AND transaction_timestamp IS NOT NULL GROUP BY ALL""").fetchall():
        monthly[merchant, month] = value or D(0)
    before = lambda month: (month - dt.timedelta(1)).replace(day=1)
    assert all(r.actual_value == monthly[r.merchant_id, r.month] for r in rows)
    error = sum(abs(r.forecast - float(r.actual_value)) for r in rows)
    naive = sum(abs(float(monthly[r.merchant_id, before(r.month)] - r.actual_value)) for r in rows)
    inside = sum(r.low <= r.actual_value <= r.high for r in rows) / len(rows)
    assert error < naive and 0.7 <= inside <= 0.95


def test_active_merchants_from_daily_summaries(spark, scratch):
    start = dt.datetime(2025, 1, 1, 12)
    sales = [(f"m{(i * i) % 700}", start + dt.timedelta(days=i % 9 * 7)) for i in range(3000)]
    rows = [sale(i, m, when, D(1)) for i, (m, when) in enumerate(sales)] + [sale("x", "y", start, D(1), "Declined"), sale("z", None, start, D(1))]
    feed = spark.createDataFrame(rows, TRANSACTIONS_FEED)
    path = os.path.join(scratch, "daily-merchants")
    # In two runs, one of them repeated.
    for part in ("transaction_id < '2'", "transaction_id >= '2'", "transaction_id >= '2'"):
        active_days.add_daily_summaries(feed.where(part), path)
    summaries = spark.read.parquet(path)

    def exact(first, last):
        return len({m for m, when in sales if first <= when.date() <= last})

    got = {r.day: r.active_merchants for r in active_days.rolling_active_merchants(summaries, 10).collect()}
    assert len(got) == 57
    for day, n in got.items():
        assert n == pytest.approx(exact(day - dt.timedelta(9), day), rel=0.05)
    assert active_days.rolling_active_merchants(summaries, 3).where("active_merchants = 0").count() == 32
    some = active_days.active_merchants(summaries, "2025-01-05", "2025-02-10").first()[0]
    assert some == pytest.approx(exact(dt.date(2025, 1, 5), dt.date(2025, 2, 10)), rel=0.05)
    assert active_days.active_merchants(summaries, "2020-01-01", "2020-02-01").first()[0] == 0
