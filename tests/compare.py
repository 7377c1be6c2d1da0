"""Comparing a Spark result with an expected result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def _norm(v, places: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _sort_key(row):
    return tuple((x is None, str(type(x)), round(x, 6) if isinstance(x, float) else x) for x in row)


def assert_same_rows(actual, expected, *, rel=1e-9):
    """Multiset equality with a relative tolerance on floats."""
    if Counter(actual) == Counter(expected):
        return
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    for a, e in zip(sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-12), (a, e)
            else:
                assert x == y, (a, e)
