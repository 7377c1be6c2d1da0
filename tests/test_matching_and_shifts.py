"""Refunds without a named sale, prices in force and level shifts against plain loops over small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal as D

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from merchant_analytics.operators.as_of import price_in_force
from merchant_analytics.operators.level_shifts import find_shifts, sales_level_shifts
from merchant_analytics.operators.refund_matching import _worth_matching, choose_sales, match_unlinked_refunds
from merchant_analytics.sources.schemas import PRICE_PROFILES, REFUND_NOTICES_TEXT, TRANSACTIONS_FEED
from merchant_analytics.sources.tables import Tables


def row(i, merchant, status, amount, when, fee=None, seen=dt.datetime(2026, 1, 1)):
    return (i, merchant, "t", "Visa", "InPerson", when, amount, None, fee, status, seen)


def greedy(tx, notices):
    """All fitting pairs of a refund and a sale, nearest first, as long as the sale covers the refund."""
    latest = {}
    for r in tx:
        if r.transaction_id not in latest or r.received_at > latest[r.transaction_id].received_at:
            latest[r.transaction_id] = r
    named = {n.refund_transaction_id: n.original_transaction_id for n in notices}
    refunds = [r for r in latest.values() if r.transaction_status == "Refunded"]
    balance = {r.transaction_id: r.transaction_amount or D(0) for r in latest.values() if r.transaction_status == "Approved"}
    for r in refunds:
        if named.get(r.transaction_id) in balance:
            balance[named[r.transaction_id]] -= abs(r.transaction_amount or D(0))
    free = {r.transaction_id: None for r in refunds if named.get(r.transaction_id) is None}
    sales = defaultdict(list)
    for s in balance:
        sales[latest[s].merchant_id].append(latest[s])
    pairs = []
    for r in (latest[i] for i in free):
        if r.merchant_id is None or r.transaction_timestamp is None or r.transaction_amount is None:
            continue
        for s in sales[r.merchant_id]:
            if s.transaction_timestamp and s.transaction_timestamp <= r.transaction_timestamp and balance[s.transaction_id] >= abs(r.transaction_amount):
                pairs.append((r.transaction_timestamp - s.transaction_timestamp, r.transaction_id, s.transaction_id))
    for _, r, s in sorted(pairs):
        value = abs(latest[r].transaction_amount)
        if free[r] is None and balance[s] >= value:
            free[r] = s
            balance[s] -= value
    return free


def matched(tx, notices, **options):
    found = match_unlinked_refunds(tx, notices, **options).collect()
    assert len({r.refund_transaction_id for r in found}) == len(found)
    return {r.refund_transaction_id: r.sale_transaction_id for r in found}


@pytest.mark.parametrize("size", [1, 7, 100_000])
def test_refunds_take_the_nearest_sale_that_covers_them(spark, size):
    rng = random.Random(size)
    start = dt.datetime(2025, 3, 1)
    rows = []
    for i in range(260):
        refund = rng.random() < 0.35
        amount = D(rng.choice([1, 2, 3, 5, 8, 40 if refund else 9]))
        when = start + dt.timedelta(minutes=30 * rng.randrange(160)) if rng.random() < 0.98 else None
        rows.append(row(f"{rng.randrange(10**6):06}-{i}", rng.choice(["a", "a", "b", None]), "Refunded" if refund else "Approved", -amount if refund else amount, when))
    rows += [row("late", "a", "Approved", D(50), start), row("late", "a", "Declined", D(50), start, seen=dt.datetime(2026, 2, 1))]
    tx = spark.createDataFrame(rows, TRANSACTIONS_FEED)
    refunds, sales = ([r[0] for r in rows if r[9] == s] for s in ("Refunded", "Approved"))
    notices = spark.createDataFrame([(r, rng.choice([None, rng.choice(sales)]), None, None) for r in refunds[::3]], REFUND_NOTICES_TEXT)
    assert matched(tx, notices, stretch_size=size) == greedy(tx.collect(), notices.collect())


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_refunds_of_whole_tables(spark, name):
    t = Tables(spark, tables_dir(name))
    expected = greedy(t.transactions.collect(), t.refund_notices.collect())
    assert expected and matched(t.transactions, t.refund_notices) == expected
    assert matched(t.transactions.limit(0), t.refund_notices) == {}


def test_equally_old_sales_are_chosen_by_their_id():
    day, none = dt.datetime(2025, 3, 1), dt.datetime(2025, 2, 1)
    rows = [("b", day, 5, False), ("a", day, 5, False), ("r2", day, 5, True), ("r1", day, 5, True), ("r3", day, 5, True), ("r0", none, 5, True)]
    names = ["transaction_id", "transaction_timestamp", "cents", "is_refund"]
    group = pa.Table.from_pylist([dict(zip(names, r), merchant_id="m", stretch=1) for r in rows])
    found = choose_sales(group).select(["transaction_id", "sale_transaction_id"]).to_pylist()
    assert [tuple(r.values()) for r in found] == [("r0", None), ("r1", "a"), ("r2", "b"), ("r3", None)]
    alone = choose_sales(group.filter(group["is_refund"]))
    assert alone["sale_transaction_id"].to_pylist() == [None] * 4


def test_the_price_of_the_day_of_sale(spark):
    day = dt.date
    profiles = [("p1", "a", "SFR", "Gold", D("0.0065"), day(2025, 1, 31)), ("p2", "a", "SFR", "Gold", D("0.0100"), day(2025, 3, 5)), ("p3", "a", "SFR", "Gold", D("0.0200"), day(2025, 3, 5))]
    at = lambda m, d, h=12: dt.datetime(2025, m, d, h)
    sales = [("s1", at(1, 30, 23)), ("s2", at(1, 31, 0)), ("s3", at(3, 4, 23)), ("s4", at(3, 5, 0)), ("s5", at(12, 1)), ("s6", None)]
    rows = [row(i, "a", "Approved", D("10.00"), when, D("0.20")) for i, when in sales] + [row("s7", None, "Approved", D("10.00"), at(4, 1), D("0.20")), row("s8", "a", "Declined", D("1.00"), at(4, 1))]
    found = price_in_force(spark.createDataFrame(rows, TRANSACTIONS_FEED), spark.createDataFrame(profiles, PRICE_PROFILES)).collect()
    got = {r.transaction_id: (r.price_profile_id, r.expected_fee, r.fee_difference) for r in found}
    none, p1, p3 = (None, None, None), ("p1", D("0.07"), D("0.13")), ("p3", D("0.20"), D("0.00"))
    assert got == {"s1": none, "s2": p1, "s3": p1, "s4": p3, "s5": p3, "s6": none, "s7": none}


def shifts_in(spark, *series):
    """The shifts found in each series."""
    rows = [(i, [float(v) for v in values]) for i, values in enumerate(series)]
    frame = spark.createDataFrame(rows, "i int, values array<double>").select("i", find_shifts(F.col("values")).alias("found"))
    found = {r.i: [tuple(x) for x in r.found] for r in frame.collect()}
    return [found[i] for i in range(len(series))]


def test_steps_are_found_and_trends_are_not(spark):
    rng = np.random.default_rng(3)
    noise = lambda n: rng.normal(0, 0.01, n)
    step = np.repeat([1.0, 5.0, 6.0], [5, 6, 4]) + noise(15)
    assert sorted(cut for cut, _, _ in shifts_in(spark, step)[0]) == [5, 11]
    assert shifts_in(spark, np.linspace(1, 3, 14) + noise(14)) == [[]]
    peak = np.ones(12)
    peak[-1] = 5
    assert shifts_in(spark, peak) == [[]]
    for constant in (np.full(12, 0.1), np.zeros(12), np.ones(5)):
        assert shifts_in(spark, constant) == [[]]


def slow_shifts(values, start=0):
    """The definition, with every error computed afresh."""
    n = len(values)
    if n < 6:
        return []
    around = lambda v: float(((v - v.mean()) ** 2).sum())
    error, cut = min((around(values[:k]) + around(values[k:]), k) for k in range(3, n - 2))
    line = np.polyval(np.polyfit(np.arange(n), values, 1), np.arange(n))
    if error > 0.3 * around(values) or error >= float(((values - line) ** 2).sum()):
        return []
    return [(start + cut, values[:cut].mean(), values[cut:].mean()), *slow_shifts(values[:cut], start), *slow_shifts(values[cut:], start + cut)]


def test_search_equals_its_definition(spark):
    rng = np.random.default_rng(8)
    series = []
    for _ in range(300):
        values = np.repeat(rng.random(4), rng.integers(2, 8, 4)) + rng.normal(0, 0.05, 1)
        series.append(values + rng.normal(0, 0.03, len(values)))
    for values, found in zip(series, shifts_in(spark, *series), strict=True):
        expected = sorted(slow_shifts(values))
        assert [x[0] for x in sorted(found)] == [x[0] for x in expected]
        assert [x[1:] for x in sorted(found)] == [pytest.approx(x[1:]) for x in expected]


def test_shifts_of_sales(spark):
    # Made-up merchants: a drops to a tenth in July, b is steady and c fills gaps with nothing; December is busy for all.
    rows = []
    for m in range(1, 13):
        for merchant, value in (("a", 100 if m < 7 else 10), ("b", 500), ("c", 50 if m in (2, 11) else None)):
            if value:
                rows.append(row(f"{merchant}{m}", merchant, "Approved", D(value * (4 if m == 12 else 1)), dt.datetime(2025, m, 3)))
    found = sales_level_shifts(spark.createDataFrame(rows, TRANSACTIONS_FEED)).collect()
    assert {(r.merchant_id, r.month) for r in found if r.merchant_id == "a"} == {("a", dt.date(2025, 7, 1))}
    shift = next(r for r in found if r.merchant_id == "a")
    assert shift.share_before > 0.15 and shift.share_after < 0.02


def test_only_sales_that_a_refund_could_reverse_are_matched(spark):
    # Made-up events of two merchants, one without a refund.
    event = lambda merchant, name, day, cents, refund=False: (merchant, name, dt.datetime(2025, 1, day), cents, refund)
    rows = [event("a", "fits", 1, 500), event("a", "small", 1, 499), event("a", "late", 3, 900), event("a", "refund", 2, 500, True), event("b", "alone", 1, 900), event("a", "unknown", 1, None)]
    events = spark.createDataFrame(rows, "merchant_id string, transaction_id string, transaction_timestamp timestamp_ntz, cents long, is_refund boolean")
    assert {r.transaction_id for r in _worth_matching(events).collect()} == {"fits", "refund"}
