"""Merchant segments and published industry figures against plain loops."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal as D

import numpy as np
import pytest

from conftest import duck_for, tables_dir
from merchant_analytics import reports
from merchant_analytics.operators import segments
from merchant_analytics.sources.schemas import TRANSACTIONS_FEED

SALES = """SELECT * FROM (SELECT * FROM transactions QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC) = 1)
WHERE transaction_status = 'Approved'"""


def points(rows):
    logs = np.log1p(np.maximum([[r.days_since_last_sale, r.sale_count, float(r.total_value)] for r in rows], 0))
    spread = logs.std(axis=0)
    return np.where(spread > 1e-9, (logs - logs.mean(axis=0)) / np.where(spread > 1e-9, spread, 1), 0)


def test_merchants_are_in_the_nearest_segment(spark):
    path = tables_dir("sf0.1")
    rows = reports.merchant_segments(spark, path).collect()
    expected = duck_for(path).execute(f"""WITH s AS ({SALES} AND merchant_id IS NOT NULL AND transaction_timestamp IS NOT NULL)
        SELECT merchant_id, (SELECT max(transaction_timestamp)::DATE FROM s) - max(transaction_timestamp)::DATE, count(*), coalesce(sum(transaction_amount), 0) FROM s GROUP BY 1""").fetchall()
    assert sorted(tuple(r)[:4] for r in rows) == sorted(expected)
    at, own = points(rows), np.array([r.segment for r in rows])
    assert set(own) == {1, 2, 3, 4, 5}
    means = np.array([at[own == s].mean(axis=0) for s in range(1, 6)])
    nearest = ((at[:, None] - means) ** 2).sum(axis=2).argmin(axis=1) + 1
    assert (nearest != own).mean() <= 0.01
    values = [np.mean([float(r.total_value) for r in rows if r.segment == s]) for s in range(1, 6)]
    assert values == sorted(values, reverse=True)


def test_few_merchants_fill_all_segments(spark):
    day = dt.datetime(2025, 1, 1)
    row = lambda i, m, d, a: (str(i), m, "t", "Visa", "InPerson", day + dt.timedelta(d), a, None, None, "Approved", day)
    different = [row(i, f"m{i}", i * i, D(10) ** (i % 4)) for i in range(5)]
    for rows, filled in ((different, 5), ([*different, row(9, "copy", 16, D(1))], 5), (different[:1], 1), ([], 0)):
        found = {r.merchant_id: r.segment for r in segments.merchant_segments(spark.createDataFrame(rows, TRANSACTIONS_FEED)).collect()}
        assert len(set(found.values())) == filled and found.get("copy") in (None, found.get("m4"))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_published_figures(spark, folder):
    path = tables_dir(folder)
    own = duck_for(path).execute(f"""SELECT m.industry, m.state, coalesce(sum(transaction_amount), 0)
        FROM ({SALES}) s JOIN (SELECT DISTINCT merchant_id, industry, state FROM merchants) m USING (merchant_id) GROUP BY m.merchant_id, 1, 2""").fetchall()
    industries = defaultdict(lambda: defaultdict(list))
    for industry, state, value in own:
        industries[industry][state].append(value)
    tells = lambda values: "few" if len(values) < 5 else "dominated" if 2 * max(values) > sum(values) else None
    expected = set()
    for industry, states in industries.items():
        outcome = {s: tells(v) for s, v in states.items()}
        hidden = [x for s, v in states.items() if outcome[s] for x in v]
        for s in sorted((s for s in states if not outcome[s]), key=lambda s: (len(states[s]), sum(states[s]), s is not None, s or "")):
            outcome[s] = "protecting" if hidden and tells(hidden) else "published"
            if outcome[s] == "published":
                hidden = []
            hidden += states[s] if outcome[s] == "protecting" else []
        everything = [x for v in states.values() for x in v]
        for s, v in states.items():
            shown = (len(v), sum(v)) if outcome[s] == "published" else (None, None)
            expected.add((industry, s, outcome[s], *shown, None if tells(everything) else sum(everything)))
    got = [tuple(r) for r in reports.publish_industry_benchmarks(spark, path).collect()]
    assert len(got) == len(expected) and set(got) == expected
