"""Exact decimal rounding of ratios against Python's decimal arithmetic on random values."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql import functions as F

from merchant_analytics.functions.columns import count_ratio, percent_change, rounded_ratio


def exact_round(numerator: Decimal, denominator: Decimal, places: int) -> Decimal | None:
    if denominator == 0:
        return None
    with localcontext() as ctx:
        ctx.prec = 80
        return (numerator / denominator).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def test_percent_change_rounds_half_away_from_zero(spark):
    rng = random.Random(11)
    rows = []
    for _ in range(4000):
        prev = Decimal(rng.randint(-10**9, 10**9)).scaleb(-2)
        cur = Decimal(rng.randint(-10**9, 10**9)).scaleb(-2)
        rows.append((cur, prev))
    # Exact ties at the second decimal place: change of 1.005% and -1.005%.
    rows += [(Decimal("201.01"), Decimal("200.00")), (Decimal("198.99"), Decimal("200.00")), (Decimal("5.00"), Decimal("0.00"))]
    df = spark.createDataFrame(rows, "cur decimal(20,2), prev decimal(20,2)")
    got = df.select("cur", "prev", percent_change("cur", "prev").alias("pct")).collect()
    for r in got:
        expected = exact_round((r.cur - r.prev) * 100, r.prev, 2)
        assert r.pct == expected, (r.cur, r.prev, r.pct, expected)


def test_count_and_money_ratios_round_exactly(spark):
    rng = random.Random(5)
    rows = [(rng.randint(0, 5000), rng.randint(0, 5000)) for _ in range(3000)] + [(1, 8), (3, 8), (0, 0)]
    df = spark.createDataFrame(rows, "a long, b long")
    for r in df.select("a", "b", count_ratio("a", "b", 4, "decimal(10,4)").alias("q")).collect():
        assert r.q == exact_round(Decimal(r.a), Decimal(r.b), 4)
    money = [(Decimal(rng.randint(-10**8, 10**8)).scaleb(-2), Decimal(rng.randint(-10**10, 10**10)).scaleb(-2)) for _ in range(3000)]
    mdf = spark.createDataFrame(money, "f decimal(20,2), v decimal(20,2)")
    out = mdf.select("f", "v", rounded_ratio(F.col("f"), F.col("v"), 6, "decimal(38,6)").alias("q")).collect()
    for r in out:
        assert r.q == exact_round(r.f, r.v, 6)
