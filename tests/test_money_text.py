"""Money and count text parsing against a plain-Python reading of the same rules, on random text."""

from __future__ import annotations

import random
import re
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from merchant_analytics.functions.money import parse_count, parse_money

PLAIN = re.compile(r"-?(\d+(\.\d*)?|\.\d+)")


def money_by_hand(text):
    if text is None:
        return None
    bare = text.strip().replace("$", "").replace(",", "")
    if len(bare) >= 2 and bare.startswith("(") and bare.endswith(")"):
        bare = "-" + bare[1:-1]
    if not PLAIN.fullmatch(bare):
        return None
    value = Decimal(bare).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    return value if abs(value) < Decimal(10) ** 14 else None


def count_by_hand(text):
    if text is None:
        return None
    bare = text.strip().replace(",", "")
    if not re.fullmatch(r"-?\d+", bare):
        return None
    value = int(bare)
    return value if -(2**63) <= value < 2**63 else None


def random_text(rng):
    pieces = ["$", ",", "(", ")", "-", ".", " ", "1", "2", "0", "9", "n/a", "pending", "%", "5", "7"]
    return "".join(rng.choice(pieces) for _ in range(rng.randint(0, 9)))


def test_money_and_counts_follow_the_rules_on_random_text(spark):
    rng = random.Random(3)
    texts = [random_text(rng) for _ in range(3000)] + [None, "", " ", "$1,234.50", "($0.5)", "$(7.)", ".25", "1,2,3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", parse_money(F.col("t")).alias("m"), parse_count(F.col("t")).alias("c")).collect()
    for r in got:
        assert r.m == money_by_hand(r.t), (r.t, r.m)
        assert r.c == count_by_hand(r.t), (r.t, r.c)
