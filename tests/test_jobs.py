"""Writing jobs: all-or-nothing loads, upsert, profitability table upkeep, exports and report ingest."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from merchant_analytics.operators.anonymize import clean_report, pseudonym_mapping
from merchant_analytics.operators.profiles import current_price_profiles
from merchant_analytics.operators.profitability import merchant_monthly_profitability
from merchant_analytics.plans import loads, profitability_jobs, report_ingest, upsert
from merchant_analytics.sources.schemas import MERCHANTS, TRANSACTIONS_FEED
from merchant_analytics.sources.tables import Tables


def fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="ma-job-"), name)


@pytest.fixture(scope="module")
def t(spark):
    return Tables(spark, tables_dir("sf0.01"))


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


def single_model_profiles(t):
    """The profiles with, per merchant, only those of one pricing model, so the table key cannot repeat."""
    one_model = t.price_profiles.groupBy("merchant_id").agg(F.max("pricing_model").alias("pm"))
    return t.price_profiles.join(one_model, "merchant_id").where(F.col("pricing_model") == F.col("pm")).drop("pm")


def month_rows(df, month: dt.date, equal: bool = True):
    cond = F.col("month") == F.lit(month)
    return df.where(cond if equal else ~cond)


def test_load_is_all_or_nothing(spark, t):
    target = fresh("merchants")
    clean = t.merchants.where(
        F.col("pricing_model").isin("SmartCharge", "SFR")
        & F.col("merchant_tier").isin("Silver", "Gold", "Platinum")
        & (F.length("merchant_name") <= 150)
        & (F.col("state").isNull() | (F.length("state") <= 10))
        & F.col("status").isNotNull()
    )
    first = loads.load_merchants(spark, clean, target).summary.first()
    n = clean.count()
    assert tuple(first) == (0, n, 0, n, n)
    again = loads.load_merchants(spark, clean, target)
    summary = again.summary.first()
    assert tuple(summary) == (n, n, n, 0, n)
    rules = {(r.rule, r.column_name): r.violations for r in again.rule_counts.collect()}
    assert rules[("primary_key", "merchant_id")] == n
    dirty = loads.load_merchants(spark, t.merchants, fresh("merchants")).summary.first()
    assert dirty.rows_violating > 0 and dirty.rows_loaded == 0 and dirty.rows_after == 0


def test_load_defaults_absent_status_to_active(spark):
    # Made-up merchant rows: one batch without a status column.
    batch = spark.createDataFrame(
        [("11111111-1111-4111-8111-111111111111", "Shop", "SFR", "Gold", dt.date(2021, 1, 1), "extra")],
        "merchant_id string, merchant_name string, pricing_model string, merchant_tier string, start_date date, junk string",
    )
    target = fresh("merchants")
    summary = loads.load_merchants(spark, batch, target).summary.first()
    assert summary.rows_loaded == 1
    stored = spark.read.schema(MERCHANTS).parquet(target).first()
    assert stored.status == "Active" and stored.industry is None


def test_load_counts_first_row_of_a_repeated_key_as_valid(spark):
    # Made-up merchant rows: a repeated id, a dirty model and a malformed id without a name.
    rows = [
        ("11111111-1111-4111-8111-111111111111", "A", "SFR", "Gold", dt.date(2021, 1, 1), "Active"),
        ("11111111-1111-4111-8111-111111111111", "A", "SFR", "Gold", dt.date(2021, 1, 1), "Active"),
        ("22222222-2222-4222-8222-222222222222", "B", "sfr", "Gold", dt.date(2021, 1, 1), "Active"),
        ("not-a-uuid", None, "SFR", "Gold", dt.date(2021, 1, 1), "Active"),
    ]
    batch = spark.createDataFrame(
        rows,
        "merchant_id string, merchant_name string, pricing_model string, merchant_tier string, "
        "start_date date, status string",
    )
    summary = loads.load_merchants(spark, batch, fresh("merchants")).summary.first()
    assert (summary.rows_received, summary.rows_violating, summary.rows_loaded) == (4, 3, 0)


def test_upsert_keeps_latest_valid_arrival_and_is_idempotent(spark, t):
    table = fresh("clean")
    first = upsert.upsert_transactions(spark, t.transactions, t.merchants, t.terminals, table)
    target = multiset(first.target)
    assert first.target.count() == first.target.select("transaction_id").distinct().count()
    counts = first.counts.first()
    assert counts.inserted == first.target.count() and counts.updated == 0 and counts.quarantined > 0
    rules = first.quarantine.select(F.explode("broken_rules").alias("r")).distinct().collect()
    assert all(":" in r.r for r in rules)
    again = upsert.upsert_transactions(spark, t.transactions, t.merchants, t.terminals, table)
    assert multiset(again.target) == target
    assert (again.counts.first().inserted, again.counts.first().updated) == (0, 0)
    # Brute force: latest valid row per id.
    valid, _ = upsert.split_valid(t.transactions, t.merchants, t.terminals)
    best = {}
    for r in valid.collect():
        if r.transaction_id not in best or r.received_at > best[r.transaction_id].received_at:
            best[r.transaction_id] = r
    assert target == Counter(tuple(r) for r in best.values())


def test_upsert_replaces_only_on_a_later_arrival(spark, t):
    known = t.transactions.join(t.merchants.select("merchant_id"), "merchant_id", "left_semi").join(
        t.terminals.select("terminal_id"), "terminal_id", "left_semi"
    )
    base = (
        known.where(F.col("transaction_status") == "Approved")
        .where(F.col("transaction_amount").isNotNull() & F.col("fee_amount").isNotNull())
        .where(F.col("transaction_timestamp").isNotNull() & F.col("payment_method").isin("Visa", "Amex"))
        .where(F.col("transaction_channel").isin("InPerson", "MOTO"))
        .limit(1)
        .collect()[0]
        .asDict()
    )
    later = dict(base, received_at=base["received_at"] + dt.timedelta(days=2), transaction_status="Declined")
    earlier = dict(base, received_at=base["received_at"] - dt.timedelta(days=2), transaction_status="Refunded")
    table = fresh("clean")
    upsert.upsert_transactions(spark, spark.createDataFrame([base], TRANSACTIONS_FEED), t.merchants, t.terminals, table)
    result = upsert.upsert_transactions(
        spark, spark.createDataFrame([later], TRANSACTIONS_FEED), t.merchants, t.terminals, table
    )
    assert result.target.first().transaction_status == "Declined"
    assert result.counts.first().updated == 1
    stale = upsert.upsert_transactions(
        spark, spark.createDataFrame([earlier], TRANSACTIONS_FEED), t.merchants, t.terminals, table
    )
    assert stale.target.first().transaction_status == "Declined"
    assert (stale.counts.first().inserted, stale.counts.first().updated) == (0, 0)


def test_compacted_upsert_table_reads_the_same(spark, t):
    from merchant_analytics.plans import clean_table

    table = fresh("clean")
    halves = t.transactions.randomSplit([0.5, 0.5], seed=4)
    upsert.upsert_transactions(spark, halves[0], t.merchants, t.terminals, table)
    snapshot = fresh("snapshot")
    assert clean_table.compact_clean_table(spark, table, snapshot) == {"upsert": 0}
    merged = upsert.upsert_transactions(spark, halves[1], t.merchants, t.terminals, table, snapshot)
    whole = upsert.upsert_transactions(spark, t.transactions, t.merchants, t.terminals, fresh("clean"))
    assert multiset(merged.target) == multiset(whole.target)
    assert multiset(clean_table.read_clean_table(spark, table)) == multiset(whole.target)


def test_materialize_refuses_repeated_keys_and_writes_nothing(spark, t):
    table = fresh("mmp")
    written = multiset(profitability_jobs.materialize_profitability(spark, t.transactions, t.price_profiles, table))
    assert len({r[:2] for r in written}) == sum(written.values()) > 0
    with pytest.raises(profitability_jobs.RepeatedKeyError):
        profitability_jobs.materialize_profitability(spark, t.transactions, t.price_profiles, table)
    assert multiset(spark.read.parquet(table).select(*profitability_jobs.PROFITABILITY_COLUMNS)) == written


def test_a_month_takes_the_profile_in_force_at_its_end(spark):
    # Made-up sales of merchants whose profiles changed within and after a month, or came late.
    sale = lambda merchant, month: ("t", merchant, "x", "Visa", "MOTO", dt.datetime(2025, month, 9), D("10.00"), None, D("0.10"), "Approved", dt.datetime(2025, 9, 9))
    tx = spark.createDataFrame([sale(m, month) for m in ("changed", "late", "none") for month in (1, 2, 3)], TRANSACTIONS_FEED)
    profiles = [
        ("p1", "changed", "SFR", dt.date(2024, 5, 1)),
        ("p2", "changed", "SmartCharge", dt.date(2025, 2, 28)),
        ("p3", "changed", "SFR", dt.date(2025, 3, 31)),
        ("p4", "changed", "Other", dt.date(2025, 3, 31)),
        ("p5", "late", "SFR", dt.date(2025, 7, 1)),
        ("p6", "late", "SmartCharge", dt.date(2025, 7, 1)),
        ("p7", "late", "SFR", dt.date(2025, 8, 1)),
    ]
    profiles = spark.createDataFrame(profiles, "price_profile_id string, merchant_id string, pricing_model string, created_at date")
    written = profitability_jobs.materialize_profitability(spark, tx, profiles, fresh("mmp")).collect()
    assert {(r.merchant_id, r.month.month): r.pricing_model for r in written} == {
        ("changed", 1): "SFR", ("changed", 2): "SmartCharge", ("changed", 3): "Other",
        ("late", 1): "SmartCharge", ("late", 2): "SmartCharge", ("late", 3): "SmartCharge",
    }
    assert len(written) == 6 and all(r.number_of_transactions == 1 for r in written)


def test_materialize_writes_partitions_and_rejects_a_second_run(spark, t):
    profiles = single_model_profiles(t)
    tx = t.transactions.where(F.col("transaction_timestamp").isNotNull())
    table = fresh("mmp")
    written = profitability_jobs.materialize_profitability(spark, tx, profiles, table)
    stored = spark.read.parquet(table).select(*profitability_jobs.PROFITABILITY_COLUMNS)
    assert multiset(stored) == multiset(written)
    assert any(name.startswith("month=") for name in os.listdir(table))
    with pytest.raises(profitability_jobs.RepeatedKeyError):
        profitability_jobs.materialize_profitability(spark, tx, profiles, table)


def test_refresh_replaces_one_month_and_is_idempotent(spark, t):
    profiles = single_model_profiles(t)
    tx = t.transactions.where(F.col("transaction_timestamp").isNotNull())
    table = fresh("mmp")
    profitability_jobs.materialize_profitability(spark, tx, profiles, table)
    may = dt.date(2025, 5, 1)
    columns = profitability_jobs.PROFITABILITY_COLUMNS
    others_before = multiset(month_rows(spark.read.parquet(table), may, equal=False).select(*columns))
    # Drop the last days of May from the input, so the refreshed month differs from the stored one.
    late_may = (F.col("transaction_timestamp") >= F.lit(dt.datetime(2025, 5, 20))) & (
        F.col("transaction_timestamp") < F.lit(dt.datetime(2025, 6, 1))
    )
    may_only = tx.where(~late_may)
    new_rows = profitability_jobs.refresh_profitability_month(spark, may_only, profiles, table, dt.date(2025, 6, 15))
    expected = month_rows(merchant_monthly_profitability(may_only, current_price_profiles(profiles)), may)
    assert multiset(new_rows) == multiset(expected)
    after = spark.read.parquet(table).select(*columns)
    assert multiset(month_rows(after, may, equal=False)) == others_before
    assert multiset(month_rows(after, may)) == multiset(expected)
    after_rows = multiset(after)
    profitability_jobs.refresh_profitability_month(spark, may_only, profiles, table, dt.date(2025, 6, 15))
    assert multiset(spark.read.parquet(table).select(*columns)) == after_rows
    # A month that has become empty is replaced by nothing.
    no_may = tx.where(F.month("transaction_timestamp") != 5)
    refreshed = profitability_jobs.refresh_profitability_month(spark, no_may, profiles, table, dt.date(2025, 6, 2))
    assert refreshed.count() == 0
    assert month_rows(spark.read.parquet(table), may).count() == 0


def test_backfill_resumes_after_the_last_finished_month(spark, t):
    profiles = single_model_profiles(t)
    table = fresh("mmp")
    first = profitability_jobs.backfill_profitability(spark, t.transactions, profiles, table, dt.date(2025, 1, 1), dt.date(2025, 3, 1))
    assert profitability_jobs.finished_months(spark, table) == {dt.date(2025, m, 1) for m in (1, 2, 3)}
    # A restart with different input leaves finished months alone and does the rest.
    nothing = t.transactions.where(F.lit(False))
    result = profitability_jobs.backfill_profitability(spark, nothing, profiles, table, dt.date(2025, 1, 1), dt.date(2025, 4, 1))
    assert multiset(result) == multiset(first)
    expected = merchant_monthly_profitability(t.transactions, current_price_profiles(profiles)).where(F.col("month") <= F.lit(dt.date(2025, 3, 1)))
    assert multiset(first) == multiset(expected.where(F.col("month").isNotNull()))


def test_backfill_stops_at_a_repeated_key(spark, t):
    table = fresh("mmp")
    result = profitability_jobs.backfill_profitability(
        spark, t.transactions, t.price_profiles, table, dt.date(2025, 1, 1), dt.date(2025, 12, 1)
    )
    done = profitability_jobs.finished_months(spark, table)
    assert done == {dt.date(2025, m, 1) for m in range(1, 13)}
    assert {r.month for r in result.select("month").distinct().collect()} == done
    assert result.count() == result.select("merchant_id", "month").distinct().count()


def test_report_ingest_hides_identities_and_keeps_rows(spark, t):
    report = t.external_report
    mapping_path, table = fresh("mapping"), fresh("external")
    out = report_ingest.ingest_external_report(spark, report, "s", mapping_path, table)
    stored = spark.read.parquet(table)
    assert stored.count() == report.count()
    source_mids = {r.mid for r in report.select("mid").distinct().collect()}
    assert not source_mids & {r.mid for r in stored.select("mid").distinct().collect()}
    assert spark.read.parquet(mapping_path).count() == report.select("mid", "trading_name").distinct().count()
    assert multiset(out) == multiset(stored)
    expected = clean_report(report).drop("mid", "trading_name")
    assert multiset(stored.drop("mid", "trading_name")) == multiset(expected)
    assert pseudonym_mapping(report, "s").count() == spark.read.parquet(mapping_path).count()


def test_report_ingest_fails_on_a_bad_month_before_writing(spark):
    # A made-up report row with a month that does not parse.
    report = spark.createDataFrame(
        [("0000000001", "Shop", "$1.00", "$0.10", "$0.20", "1", "$1.00", "5411", "Food", "2025-13-45")],
        ",".join(f"{c} string" for c in ["mid", "trading_name", "value_of_transactions", "msf_margin", "merchant_service_fee", "number_of_transactions", "average_transaction", "mcc", "industry", "month"]),
    )
    mapping_path, table = fresh("mapping"), fresh("external")
    with pytest.raises(report_ingest.ReportMonthError):
        report_ingest.ingest_external_report(spark, report, "s", mapping_path, table)
    assert not os.path.exists(mapping_path) and not os.path.exists(table)


def test_current_profiles_make_the_table_key_unique(spark, t):
    tx = t.transactions.where(F.col("transaction_timestamp").isNotNull())
    table = fresh("mmp")
    written = profitability_jobs.materialize_profitability(spark, tx, current_price_profiles(t.price_profiles), table)
    assert written.count() == written.select("merchant_id", "month").distinct().count()


def test_command_line_lists_and_runs_a_report(spark, capsys):
    from merchant_analytics.__main__ import main

    assert main(["--list"]) == 0
    assert "executive_dashboard" in capsys.readouterr().out.split()
    out = fresh("dashboard")
    assert main(["executive_dashboard", tables_dir("sf0.01"), out, "--format", "csv"]) == 0
    assert spark.read.option("header", "true").csv(out).count() == 13


def test_report_file_with_received_headers_is_ingested(spark):
    from merchant_analytics.operators.anonymize import REPORT_HEADERS

    # A made-up report file with the headers as a sender would write them.
    rows = [
        ("0012345678", "Corner Deli", "$1,234.50", "($2.10)", "$20.00", "1,024", " $12.06 ", "0742", "Vets", "2025-03-01"),
        ("0012345678", "Corner Deli", "-", "n/a", "$5.00", "7", None, "0742", "Vets", "2025-04-01"),
    ]
    folder = fresh("report-csv")
    spark.createDataFrame(rows, ", ".join(f"`{h}` string" for h in REPORT_HEADERS)).coalesce(1).write.option(
        "header", "true"
    ).csv(folder)
    out = report_ingest.ingest_report_file(spark, folder, "s", fresh("mapping"), fresh("external"))
    got = sorted(out.collect(), key=lambda r: r.month)
    assert [r.value_of_transactions for r in got] == [D("1234.5"), None]
    assert [r.msf_margin for r in got] == [D("-2.1"), None]
    assert [r.number_of_transactions for r in got] == [1024, 7]
    assert got[0].mcc == "0742" and got[0].mid.startswith("MI") and got[0].mid == got[1].mid


def test_stage_and_load_lands_the_published_rows(spark, t):
    clean_feed = (
        t.transactions.join(t.terminals.select("terminal_id"), "terminal_id", "left_semi")
        .where(F.col("transaction_status").isin("Approved", "Declined", "Refunded"))
        .where(F.col("payment_method").isin("Visa", "Mastercard", "Amex", "EFTPOS"))
        .where(F.col("transaction_channel").isin("InPerson", "MOTO"))
        .where(F.col("transaction_timestamp").isNotNull() & F.col("transaction_amount").isNotNull())
        .dropDuplicates(["transaction_id"])
    )
    owners_known = clean_feed.join(
        t.terminals.join(t.merchants.select("merchant_id"), "merchant_id", "left_semi").select("terminal_id"),
        "terminal_id",
        "left_semi",
    )
    table = fresh("transactions")
    result = loads.stage_and_load_transactions(spark, owners_known, t.terminals, t.merchants, fresh("staged"), table)
    summary = result.summary.first()
    n = owners_known.count()
    assert tuple(summary) == (0, n, 0, n, n)
    stored = spark.read.parquet(table)
    assert stored.columns == loads.TRANSACTIONS.fieldNames()
