"""Groups of business names against comparing every pair."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from conftest import tables_dir
from merchant_analytics.operators.trading_names import trading_name_groups
from merchant_analytics.sources.tables import Tables


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def all_pairs(names):
    counts = Counter(n for n in names if n is not None)
    bare = {n: "".join(c for c in n.lower() if c.isalpha() or c.isdigit()) for n in counts}
    digits = {b: [c for c in b if c.isdigit()] for b in bare.values()}
    root = {b: b for b in digits}

    def find(b):
        while root[b] != b:
            b = root[b]
        return b

    forms = sorted(root, key=len)
    for i, a in enumerate(forms):
        for b in forms[i + 1 :]:
            errors = len(a) // 10
            if len(b) - len(a) > errors:
                break
            if digits[a] == digits[b] and errors and distance(a, b) <= errors:
                root[find(a)] = find(b)
    best = {}
    for n in sorted(counts, key=lambda n: (-counts[n], n.encode())):
        best.setdefault(find(bare[n]), n)
    return {n: best[find(bare[n])] for n in counts}


def grouped(report):
    rows = trading_name_groups(report).collect()
    assert len({r.trading_name for r in rows}) == len(rows)
    return {r.trading_name: r.business_name for r in rows}


def misspelled(rng, name, errors):
    for _ in range(errors):
        i = rng.randrange(len(name))
        name = name[:i] + rng.choice(["", "x", "é" + name[i], "q", " "]) + name[i + 1 :]
    return name


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(4)
    words = "harbour granite optical cycles café bakery noodle house 12 7 of and saltbush".split()
    names = [None, "", " - ", "a", "A.", "Łódź Pierogi Bar 66", "ŁÓDŹ pierogi-bar 66", "lodz pierogi bar 66"]
    for _ in range(90):
        # Made-up business names of 5 to about 90 characters with typing errors.
        name = " ".join(rng.choice(words) for _ in range(rng.choice([1, 2, 2, 3, 4, 6, 12])))
        names += [name] * rng.randrange(1, 4)
        names += [misspelled(rng, name, rng.randrange(1, 2 + len(name) // 9)).title() for _ in range(3)]
    report = spark.createDataFrame([(n, 1) for n in names], "trading_name string, x int")
    assert grouped(report) == all_pairs(names)


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_whole_reports(spark, name):
    report = Tables(spark, tables_dir(name)).external_report
    assert grouped(report) == all_pairs([r.trading_name for r in report.select("trading_name").collect()])


def test_no_names(spark):
    assert grouped(spark.createDataFrame([(None,)], "trading_name string")) == {}
