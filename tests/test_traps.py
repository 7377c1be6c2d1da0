"""Hand-worked cases for the semantic traps, on small rows built here (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from merchant_analytics.functions.money import parse_count, parse_money
from merchant_analytics.operators import (
    anonymize,
    kpis,
    merchants,
    overview,
    profitability,
    profiling,
    trends,
)
from merchant_analytics.operators.ranking import rank_descending
from merchant_analytics.sources.schemas import MERCHANTS, PRICE_PROFILES, TRANSACTIONS_FEED

M1, M2, M3 = (f"00000000-0000-4000-8000-00000000000{i}" for i in (1, 2, 3))


def ts(month: int, day: int = 1, hour: int = 12) -> dt.datetime:
    return dt.datetime(2025, month, day, hour)


def tx_rows(spark, rows):
    """rows: (id, merchant, status, amount, fee, timestamp)."""
    full = [
        (tid, m, "t-" + (m or "none"), "Visa", "InPerson", when, amt, None, fee, status, when)
        for tid, m, status, amt, fee, when in rows
    ]
    return spark.createDataFrame(full, TRANSACTIONS_FEED)


def merchant_rows(spark, rows):
    """rows: (merchant_id, name, tier, model, industry)."""
    full = [(m, n, ind, None, None, model, tier, dt.date(2020, 1, 1), "Active") for m, n, tier, model, ind in rows]
    return spark.createDataFrame(full, MERCHANTS)


def test_status_text_is_exact(spark):
    tx = tx_rows(
        spark,
        [
            ("a", M1, "Approved", D("10.00"), D("0.10"), ts(1)),
            ("b", M1, "approved", D("20.00"), D("0.20"), ts(1)),
            ("c", M1, " Approved", D("30.00"), D("0.30"), ts(1)),
            ("d", M1, None, D("40.00"), D("0.40"), ts(1)),
        ],
    )
    wide = overview.status_counts_wide(tx).first()
    assert (wide.approved_cnt, wide.declined_cnt, wide.refunded_cnt) == (1, 0, 0)
    assert kpis.approval_rate(tx).first().approval_rate == pytest.approx(0.25)
    assert kpis.avg_approved_amount(tx).first().avg_transaction_amount == pytest.approx(10.0)


def test_empty_table_rates_are_null_and_counts_zero(spark):
    tx = tx_rows(spark, [])
    assert kpis.approval_rate(tx).first().approval_rate is None
    assert kpis.refund_share(tx).first().refund_percentage is None
    assert overview.transaction_count(tx).first().transaction_count == 0
    assert tuple(overview.status_counts_wide(tx).first()) == (0, 0, 0)
    assert overview.total_value(tx).first().total_transaction_value is None


def test_refund_impact_is_null_without_refunds(spark):
    tx = tx_rows(
        spark,
        [
            ("a", M1, "Approved", D("10.00"), D("0.10"), ts(1)),
            ("b", M1, "Refunded", D("-4.00"), D("0.00"), ts(2)),
            ("c", M1, "Declined", D("6.00"), D("0.06"), ts(2)),
            ("d", M1, "Approved", D("1.00"), D("0.01"), None),
        ],
    )
    rows = {r.month: r for r in kpis.monthly_refund_impact(tx).collect()}
    assert rows[dt.datetime(2025, 1, 1)].refund_impact is None
    assert rows[dt.datetime(2025, 1, 1)].net_value is None
    assert rows[dt.datetime(2025, 2, 1)].refund_impact == D("-4.00")
    assert rows[dt.datetime(2025, 2, 1)].net_value == D("6.00")
    assert None in rows


def test_month_over_month_skips_gaps_and_keeps_signs(spark):
    tx = tx_rows(
        spark,
        [
            ("a", M1, "Approved", D("-50.00"), D("0"), ts(1)),
            ("b", M1, "Approved", D("-100.00"), D("0"), ts(3)),
            ("c", M1, "Approved", D("0.00"), D("0"), ts(4)),
            ("d", M1, "Approved", D("7.00"), D("0"), ts(5)),
            ("e", M1, "Approved", D("3.00"), D("0"), None),
        ],
    )
    rows = trends.month_over_month(tx).collect()
    assert [r.month for r in rows] == [dt.date(2025, 1, 1), dt.date(2025, 3, 1), dt.date(2025, 4, 1), dt.date(2025, 5, 1), None]
    first, march, april, may, null_month = rows
    assert first.prev_month_value is None and first.change_pct is None
    # March follows January (February is absent): -100 vs -50 is -50, and the negative base flips the sign.
    assert march.prev_month_value == D("-50.00") and march.change_value == D("-50.00")
    assert march.change_pct == D("100.00")
    assert april.change_pct == D("-100.00")
    assert may.prev_month_value == D("0.00") and may.change_pct is None
    assert null_month.prev_month_value == D("7.00")


def test_streaks_are_nested(spark):
    values = [100, 90, 80, 70, 60, 65, 50, 40, 30]
    tx = tx_rows(spark, [(f"r{i}", M1, "Approved", D(v), D("0"), ts(i + 1)) for i, v in enumerate(values)])
    two = {(r.merchant_id, r.month) for r in trends.two_step_decline(tx).collect()}
    three = {(r.merchant_id, r.month) for r in trends.decline_streak(tx, 3).collect()}
    two_by_streak = {(r.merchant_id, r.month) for r in trends.decline_streak(tx, 2).collect()}
    assert two == two_by_streak
    assert three <= two
    assert sorted(r.month for r in trends.decline_streak(tx, 3).collect()) == [
        dt.date(2025, 4, 1),
        dt.date(2025, 5, 1),
        dt.date(2025, 9, 1),
    ]


def test_rank_ties_share_and_leave_gaps_null_first(spark):
    df = spark.createDataFrame(
        [("a", D("5.00")), ("b", D("9.00")), ("c", D("9.00")), ("d", None), ("e", D("1.00"))],
        "k string, v decimal(20,2)",
    )
    first = {r.k: r.r for r in rank_descending(df, "v", "r", nulls="first").collect()}
    assert first == {"d": 1, "b": 2, "c": 2, "a": 4, "e": 5}
    none = {r.k: r.r for r in rank_descending(df, "v", "r", nulls="none").collect()}
    assert none == {"d": None, "b": 1, "c": 1, "a": 3, "e": 4}


def test_rank_matches_brute_force_with_heavy_ties(spark):
    rng = random.Random(7)
    values = [rng.choice([None, 0, 0, 0, 5]) if rng.random() < 0.4 else rng.randint(-50, 50) for _ in range(3000)]
    df = spark.createDataFrame(
        [(i, None if v is None else D(v)) for i, v in enumerate(values)], "k int, v decimal(20,2)"
    )
    got = {r.k: r.r for r in rank_descending(df, "v", "r", nulls="first", ranges=16).collect()}
    nulls = sum(v is None for v in values)
    for i, v in enumerate(values):
        expected = 1 if v is None else 1 + nulls + sum(1 for w in values if w is not None and w > v)
        assert got[i] == expected


def test_profile_fan_out_counts_each_pairing(spark):
    tx = tx_rows(
        spark,
        [
            ("a", M1, "Approved", D("10.00"), D("0.15"), ts(1)),
            ("b", M1, "Approved", D("11.00"), D("0.17"), ts(1)),
            ("c", M2, "Approved", D("5.00"), D("0.04"), ts(1)),
            ("d", M3, "Approved", D("5.00"), D("0.04"), ts(1)),
        ],
    )
    pp = spark.createDataFrame(
        [
            ("p1", M1, "SmartCharge", "Gold", D("0.0120"), dt.date(2024, 12, 1)),
            ("p2", M1, "SmartCharge", "Gold", D("0.0120"), dt.date(2025, 7, 1)),
            ("p3", M2, "SmartCharge", "Gold", D("0.0120"), dt.date(2024, 12, 1)),
            ("p4", M2, "SFR", "Gold", D("0.0065"), dt.date(2025, 7, 1)),
        ],
        PRICE_PROFILES,
    )
    rows = {(r.merchant_id, r.pricing_model): r for r in profitability.merchant_monthly_profitability(tx, pp).collect()}
    assert set(rows) == {(M1, "SmartCharge"), (M2, "SmartCharge"), (M2, "SFR")}
    m1 = rows[(M1, "SmartCharge")]
    assert m1.number_of_transactions == 4
    assert m1.total_transaction_value == D("42.00")
    assert m1.avg_transaction_value == D("10.50")
    assert rows[(M2, "SFR")].number_of_transactions == 1


def test_mean_rounds_half_away_from_zero_exactly(spark):
    tx = tx_rows(
        spark,
        [
            ("a", M1, "Approved", D("0.01"), D("0"), ts(1)),
            ("b", M1, "Approved", D("0.00"), D("0"), ts(1)),
            ("c", M2, "Approved", D("-0.01"), D("0"), ts(1)),
            ("d", M2, "Approved", D("0.00"), D("0"), ts(1)),
        ],
    )
    pp = spark.createDataFrame(
        [("p1", M1, "SFR", "Gold", D("0.0065"), dt.date(2024, 12, 1)), ("p2", M2, "SFR", "Gold", D("0.0065"), dt.date(2024, 12, 1))],
        PRICE_PROFILES,
    )
    got = {r.merchant_id: r.avg_transaction_value for r in profitability.merchant_monthly_profitability(tx, pp).collect()}
    assert got == {M1: D("0.01"), M2: D("-0.01")}


@pytest.mark.parametrize(
    "text,expected",
    [
        ("$1,234.50", D("1234.5")),
        ("($12.30)", D("-12.3")),
        ("$(12.30)", D("-12.3")),
        (" $68.60 ", D("68.6")),
        ("-", None),
        ("$-", None),
        ("", None),
        ("n/a", None),
        ("pending", None),
        ("(-5)", None),
        ("1.5%", None),
        (None, None),
        ("$0.00", D("0")),
    ],
)
def test_money_text(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(parse_money(F.col("t")).alias("v")).first().v
    assert (got is None and expected is None) or got == expected


def test_count_text(spark):
    df = spark.createDataFrame([("1,234",), ("12.5",), ("",), (None,), ("-",), ("77",)], "t string")
    assert [r.v for r in df.select(parse_count(F.col("t")).alias("v")).collect()] == [1234, None, None, None, None, 77]


def test_pseudonym_mapping_is_one_to_one_and_repeatable(spark):
    # Made-up report identities, including a null mid, a null name and a renamed mid.
    report = spark.createDataFrame(
        [
            ("0000000001", "Acme"),
            ("0000000001", "Acme Renamed"),
            ("0000000002", None),
            (None, "Nameless"),
            (None, None),
            ("0000000002", None),
        ]
        + [(f"{i:010d}", f"Shop {i}") for i in range(10, 60)],
        "mid string, trading_name string",
    )
    mapping = anonymize.pseudonym_mapping(report, "salt-1").collect()
    assert len(mapping) == 55
    assert len({r.new_mid for r in mapping}) == 55
    assert all(re.fullmatch(r"MI\d{10}", r.new_mid) for r in mapping)
    ordinals = sorted(int(r.new_name.rsplit(" ", 1)[1]) for r in mapping)
    assert ordinals == list(range(55))
    pattern = (
        r"(" + "|".join(anonymize.NAME_ADJECTIVES) + r") (" + "|".join(anonymize.NAME_NOUNS) + r") Pty Ltd \d{4,}"
    )
    assert all(re.fullmatch(pattern, r.new_name) for r in mapping)
    again = {(r.mid, r.trading_name): (r.new_mid, r.new_name) for r in anonymize.pseudonym_mapping(report, "salt-1").collect()}
    assert again == {(r.mid, r.trading_name): (r.new_mid, r.new_name) for r in mapping}
    swapped = anonymize.pseudonymize(report, anonymize.pseudonym_mapping(report, "salt-1"))
    assert swapped.count() == report.count()
    assert swapped.where(F.col("mid").isNull() | ~F.col("mid").startswith("MI")).count() == 0


def test_value_counts_and_crosstab_shares_sum_to_one(spark):
    m = merchant_rows(
        spark,
        [
            (M1, "a", "Gold", "SmartCharge", None),
            (M2, "b", "Gold", "SFR", None),
            (M3, "c", "GOLD", "SFR", None),
            ("x", "d", None, "SFR", None),
            ("y", "e", "Silver", "smartcharge", None),
        ],
    )
    counts = profiling.value_counts(m, "merchant_tier").collect()
    assert [(r.value, r.n) for r in counts][0] == ("Gold", 2)
    assert sum(r.share for r in counts) == pytest.approx(1.0)
    shares = {r.merchant_tier: (r.SmartCharge, r.SFR) for r in profiling.crosstab_shares(m, "merchant_tier", "pricing_model", ["SmartCharge", "SFR"]).collect()}
    assert shares == {"Gold": (0.5, 0.5), "GOLD": (0.0, 1.0)}


def test_latest_transactions_puts_null_timestamps_first(spark):
    tx = tx_rows(
        spark,
        [
            ("a", M1, "Approved", D("1"), D("0"), ts(1)),
            ("b", M1, "Approved", D("1"), D("0"), None),
            ("a", M1, "Approved", D("1"), D("0"), ts(1)),
            ("c", M1, "Approved", D("1"), D("0"), ts(3)),
        ],
    )
    assert [r.transaction_id for r in overview.latest_transactions(tx, 3).collect()] == ["b", "c", "a"]


def test_high_refund_uses_the_pooled_rate(spark):
    tx = tx_rows(
        spark,
        [("a", M1, "Refunded", D("1"), D("0"), ts(1))]
        + [(f"b{i}", M2, "Approved", D("1"), D("0"), ts(1)) for i in range(8)]
        + [("c", M2, "Refunded", D("1"), D("0"), ts(1))],
    )
    m = merchant_rows(spark, [(M1, "one", "Gold", "SFR", None), (M2, "two", "Gold", "SFR", None)])
    rows = merchants.high_refund_merchants(tx, m).collect()
    assert [r.merchant_id for r in rows] == [M1]
    assert rows[0].avg_refund_rate == pytest.approx(0.2)


def test_report_headers_are_normalized(spark):
    from merchant_analytics.operators.anonymize import REPORT_HEADERS, normalize_report

    # A made-up report row with the headers as received, plus an extra column.
    raw = spark.createDataFrame([tuple(f"v{i}" for i in range(11))], [*REPORT_HEADERS, "Notes"])
    out = normalize_report(raw)
    assert out.columns == list(REPORT_HEADERS.values())
    assert out.first().mid == "v0"


def test_named_constraint_checks_agree_with_the_report(spark):
    from conftest import tables_dir
    from merchant_analytics.operators import quality
    from merchant_analytics.sources.tables import Tables

    t = Tables(spark, tables_dir("odd"))
    tables = {"merchants": t.merchants, "terminals": t.terminals, "price_profiles": t.price_profiles, "transactions": t.transactions}
    report = {(r.table_name, r.rule, r.column_name): r.violations for r in quality.data_quality_report(tables).collect()}
    parts = [
        quality.check_not_null(t.transactions, "transactions"),
        quality.check_domains(t.transactions, "transactions"),
        quality.check_types(t.merchants, "merchants"),
        quality.check_primary_key(t.transactions, "transactions"),
        quality.check_foreign_keys(tables),
    ]
    for part in parts:
        for r in part.collect():
            assert report[(r.table_name, r.rule, r.column_name)] == r.violations
    doubled = quality.check_primary_key(t.merchants, "merchants", existing=t.merchants).first()
    assert doubled.violations == t.merchants.count()


def test_create_tables_makes_empty_typed_tables_once(spark, scratch):
    import os

    from merchant_analytics.sources.files import create_tables, read_parquet_or_empty
    from merchant_analytics.sources.schemas import TABLE_SCHEMAS

    root = os.path.join(scratch, "catalog")
    paths = create_tables(spark, root, TABLE_SCHEMAS)
    for name, path in paths.items():
        df = read_parquet_or_empty(spark, path, TABLE_SCHEMAS[name])
        assert df.count() == 0 and df.schema == TABLE_SCHEMAS[name]
    assert create_tables(spark, root, TABLE_SCHEMAS) == paths


def test_clean_currency_parses_only_the_money_columns(spark):
    from merchant_analytics.operators.anonymize import clean_currency

    # Made-up report values.
    df = spark.createDataFrame([("$1,000.50", "($2.00)", "keep")], "a string, b string, c string")
    row = clean_currency(df, ["a", "b"]).first()
    assert (row.a, row.b, row.c) == (D("1000.5"), D("-2"), "keep")


def test_a_stored_mapping_is_extended_without_changing_old_pseudonyms(spark, scratch):
    import os

    from merchant_analytics.plans.report_ingest import write_pseudonym_mapping

    # Made-up report identities for two months.
    january = spark.createDataFrame(
        [(f"{i:010d}", f"Shop {i}") for i in range(30)] + [(None, "No id")], "mid string, trading_name string"
    )
    february = spark.createDataFrame(
        [(f"{i:010d}", f"Shop {i}") for i in range(20, 45)] + [(None, "No id"), ("0000000003", "Renamed")],
        "mid string, trading_name string",
    )
    path = os.path.join(scratch, "mapping-extend")
    first = {(r.mid, r.trading_name): (r.new_mid, r.new_name) for r in write_pseudonym_mapping(spark, january, "s", path).collect()}
    both = write_pseudonym_mapping(spark, february, "s", path).collect()
    again = write_pseudonym_mapping(spark, february, "s", path).collect()
    mapping = {(r.mid, r.trading_name): (r.new_mid, r.new_name) for r in both}
    assert len(both) == len(again) == 31 + 16
    assert all(mapping[k] == v for k, v in first.items())
    assert len({v[0] for v in mapping.values()}) == len(mapping)
    assert sorted(int(v[1].rsplit(" ", 1)[1]) for v in mapping.values()) == list(range(len(mapping)))


def test_top_k_sum_matches_brute_force_with_ties(spark):
    from merchant_analytics.operators.ranking import top_k_sum

    rng = random.Random(9)
    rows = []
    for g in range(5):
        size = rng.randint(1, 400)
        values = [rng.choice([5, 5, 5, 0, -3]) if rng.random() < 0.5 else rng.randint(-100, 1000) for _ in range(size)]
        k = rng.randint(1, size)
        rows += [(g, D(v), k) for v in values]
    df = spark.createDataFrame(rows, "g int, v decimal(20,2), k bigint")
    df = df.withColumn("k2", F.greatest(F.lit(1), F.col("k") - 3))
    got = {r.g: (r.top_k, r.top_k2) for r in top_k_sum(df, "g", "v", ["k", "k2"], ranges=8).collect()}
    for g in range(5):
        values = sorted((r[1] for r in rows if r[0] == g), reverse=True)
        k = next(r[2] for r in rows if r[0] == g)
        assert got[g] == (sum(values[:k]), sum(values[: max(1, k - 3)]))


@pytest.mark.parametrize(
    "report",
    [
        lambda tx, m: merchants.merchant_rank(tx, m),
        lambda tx, m: merchants.merchant_scorecard(tx, m),
        lambda tx, m: merchants.merchant_value_concentration(tx),
        lambda tx, m: trends.monthly_retention_cohorts(tx),
        lambda tx, m: trends.merchant_churn(tx),
        lambda tx, m: trends.volume_anomalies(tx),
        lambda tx, m: kpis.executive_dashboard(tx),
        lambda tx, m: overview.latest_transactions(tx),
    ],
)
def test_reports_accept_empty_input(spark, report):
    tx = tx_rows(spark, [])
    m = merchant_rows(spark, [(M1, "one", "Gold", "SFR", None)])
    out = report(tx, m).collect()
    assert all(r is not None for r in out)


def test_quality_report_on_empty_tables_counts_zero(spark):
    from merchant_analytics.operators.quality import data_quality_report
    from merchant_analytics.sources.schemas import TABLE_SCHEMAS

    tables = {t: spark.createDataFrame([], TABLE_SCHEMAS[t]) for t in ["merchants", "terminals", "price_profiles", "transactions"]}
    rows = data_quality_report(tables).collect()
    assert rows and all(r.violations == 0 for r in rows)


def test_reference_flags_handle_nulls_and_unknown_pairs(spark):
    from merchant_analytics.operators.common import with_reference_flags

    rows = spark.createDataFrame(
        [("a", "m1", "t1"), ("b", "m1", "t9"), ("c", None, "t1"), ("d", "m9", None), ("e", "m1", "t1")],
        "id string, merchant_id string, terminal_id string",
    )
    parent_m = spark.createDataFrame([("m1",)], "merchant_id string")
    parent_t = spark.createDataFrame([("t1",)], "terminal_id string")
    flagged = with_reference_flags(
        rows, [("merchant_id", parent_m, "merchant_id"), ("terminal_id", parent_t, "terminal_id")]
    )
    got = {r.id: (r._known_merchant_id, r._known_terminal_id) for r in flagged.collect()}
    assert got == {
        "a": (True, True),
        "b": (True, False),
        "c": (False, True),
        "d": (False, False),
        "e": (True, True),
    }
    assert flagged.count() == rows.count()


def test_global_totals_attach_to_every_row(spark):
    from merchant_analytics.operators.common import with_totals

    df = spark.createDataFrame([(1, D("2.50")), (2, D("7.50")), (3, None)], "k int, v decimal(10,2)")
    totals = df.agg(F.sum("v").alias("total"), F.count("v").alias("n"))
    rows = with_totals(df, totals).orderBy("k").collect()
    assert [(r.k, r.total, r.n) for r in rows] == [(1, D("10.00"), 2), (2, D("10.00"), 2), (3, D("10.00"), 2)]
    empty = df.where(F.lit(False))
    assert with_totals(empty, empty.agg(F.count(F.lit(1)).alias("n"))).count() == 0


def test_report_months_parse_with_another_format(spark):
    from merchant_analytics.operators.anonymize import REPORT_HEADERS, clean_report

    # A made-up report row whose month is written day first.
    values = ["0000000001", "Shop", "$1.00", "$0.10", "$0.20", "3", "$0.33", "5411", "Food", "01/03/2025"]
    report = spark.createDataFrame([tuple(values)], ", ".join(f"{c} string" for c in REPORT_HEADERS.values()))
    row = clean_report(report, "dd/MM/yyyy").first()
    assert row.month == dt.datetime(2025, 3, 1)
