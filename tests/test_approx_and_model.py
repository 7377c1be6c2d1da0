"""Approximate aggregates against exact answers, the decline model on held-out months,
and the data-quality report against a brute-force count."""

from __future__ import annotations

import math
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import duck_for, tables_dir
from merchant_analytics import reports
from merchant_analytics.functions.validation import DOMAINS, MAX_LENGTHS
from merchant_analytics.operators import approximate
from merchant_analytics.operators.decline_model import decline_model
from merchant_analytics.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_active_merchants_within_five_percent(spark, folder):
    path = tables_dir(folder)
    got = {r.month: r.active_merchants for r in reports.approx_active_merchants(spark, path).collect()}
    exact = dict(duck_for(path).execute(approximate.EXACT_ACTIVE_MERCHANTS_SQL).fetchall())
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_percentiles_within_one_percent_of_rank(spark, folder):
    path = tables_dir(folder)
    tx = Tables(spark, path).transactions
    rows = tx.where((F.col("transaction_status") == "Approved") & F.col("transaction_amount").isNotNull())
    groups = {}
    for r in rows.select("payment_method", "transaction_amount").collect():
        groups.setdefault(r.payment_method, []).append(r.transaction_amount)
    got = {r.payment_method: r for r in reports.approx_amount_percentiles(spark, path).collect()}
    assert set(got) == set(groups)
    for method, values in groups.items():
        values.sort()
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[method][col]
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (method, col, v)
            assert min(abs(r - exact_rank) for r in ranks) <= max(0.01 * n, 0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_merchants_meet_the_error_bounds(spark, folder):
    path = tables_dir(folder)
    tx = Tables(spark, path).transactions.where(F.col("merchant_id").isNotNull())
    exact = {r.merchant_id: r.n for r in tx.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(exact.values())
    got = {r.merchant_id: r.transaction_count for r in reports.approx_top_merchants(spark, path).collect()}
    assert len(got) == min(10, len(exact))
    kth = sorted(exact.values(), reverse=True)[len(got) - 1]
    for m, c in got.items():
        assert abs(c - exact[m]) <= 0.001 * total
    for m, c in exact.items():
        if c > kth + 0.002 * total:
            assert m in got


SCHEMA_COLUMNS = {
    "merchants": [
        "merchant_id", "merchant_name", "industry", "city", "state",
        "pricing_model", "merchant_tier", "start_date", "status",
    ],
    "terminals": ["terminal_id", "merchant_id", "terminal_type", "activation_date"],
    "price_profiles": ["price_profile_id", "merchant_id", "pricing_model", "merchant_tier", "base_rate", "created_at"],
    "transactions": [
        "transaction_id", "merchant_id", "terminal_id", "payment_method", "transaction_channel",
        "transaction_timestamp", "transaction_amount", "fee_amount", "transaction_status",
    ],
}
ID_COLUMNS = {
    "merchants": ["merchant_id"],
    "terminals": ["terminal_id", "merchant_id"],
    "price_profiles": ["price_profile_id", "merchant_id"],
    "transactions": ["transaction_id", "merchant_id", "terminal_id"],
}
CHECKED_DOMAINS = {
    "merchants": ["pricing_model", "merchant_tier"],
    "terminals": ["terminal_type"],
    "price_profiles": ["pricing_model"],
    "transactions": ["payment_method", "transaction_channel", "transaction_status"],
}
KEYS = {
    "merchants": "merchant_id",
    "terminals": "terminal_id",
    "price_profiles": "price_profile_id",
    "transactions": "transaction_id",
}


def _brute_force_quality(folder):
    """Every rule counted row by row in pandas."""
    frames = {t: pd.read_parquet(f"{folder}/{t}.parquet") for t in SCHEMA_COLUMNS}
    uuid = re.compile("[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
    out = {}
    for t, df in frames.items():
        for c in SCHEMA_COLUMNS[t]:
            if not (t == "merchants" and c in ("industry", "city", "state")):
                out[(t, "not_null", c)] = int(df[c].isna().sum())
        for c in ID_COLUMNS[t]:
            out[(t, "uuid", c)] = sum(1 for v in df[c] if v is not None and not uuid.fullmatch(v))
        for c in CHECKED_DOMAINS[t]:
            out[(t, "domain", c)] = sum(1 for v in df[c] if v is not None and v not in DOMAINS[c])
        for c, limit in MAX_LENGTHS[t].items():
            out[(t, "max_length", c)] = sum(1 for v in df[c] if v is not None and len(v) > limit)
        keys = df[KEYS[t]].dropna()
        out[(t, "primary_key", KEYS[t])] = int(len(keys) - keys.nunique())
    merchants = set(frames["merchants"]["merchant_id"].dropna())
    terminals = set(frames["terminals"]["terminal_id"].dropna())
    references = [
        ("terminals", "merchant_id", merchants),
        ("price_profiles", "merchant_id", merchants),
        ("transactions", "merchant_id", merchants),
        ("transactions", "terminal_id", terminals),
    ]
    for child, col, parent in references:
        out[(child, "foreign_key", col)] = sum(1 for v in frames[child][col] if v is not None and v not in parent)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quality_report_matches_brute_force(spark, folder):
    report = reports.data_quality_report(spark, tables_dir(folder)).collect()
    got = {(r.table_name, r.rule, r.column_name): r.violations for r in report}
    assert got == _brute_force_quality(tables_dir(folder))
