"""Plan shapes: no row-at-a-time Python, no cartesian products, filters and pruning reach the scan."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import tables_dir
from merchant_analytics import reports
from merchant_analytics.operators.profitability import merchant_monthly_profitability
from merchant_analytics.operators.trading_names import close_names
from merchant_analytics.plans.profitability_jobs import month_range
from merchant_analytics.plans.upsert import split_valid_rows, upsert_transactions
from merchant_analytics.sources.tables import Tables

READ_ONLY = sorted(
    name
    for name in dir(reports)
    if not name.startswith("_") and callable(getattr(reports, name)) and getattr(reports, name).__module__ == reports.__name__
)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_report_plan_shape(spark, name):
    plan = plan_of(getattr(reports, name)(spark, tables_dir("sf0.001")))
    python = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "MapInArrow")
    for forbidden in (*python, "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, (name, forbidden)


def test_month_refresh_filter_reaches_the_scan(spark):
    t = Tables(spark, tables_dir("sf0.01"))
    df = merchant_monthly_profitability(t.transactions, t.price_profiles, month_filter=month_range(dt.date(2025, 5, 1)))
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = plan_of(df)
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)
    pushed = [line for line in plan.split("\n") if "transactions.parquet" in line][0]
    assert "GreaterThanOrEqual(transaction_timestamp,2025-05-01T00:00)" in pushed
    assert "LessThan(transaction_timestamp,2025-06-01T00:00)" in pushed
    assert "EqualTo(transaction_status,Approved)" in pushed


def test_count_reads_no_payload_columns(spark):
    plan = plan_of(reports.total_fees(spark, tables_dir("sf0.01")))
    assert "ReadSchema: struct<fee_amount:decimal(10,2)>" in plan


def test_scan_table_reads_only_the_chosen_columns(spark):
    from merchant_analytics.sources.tables import scan_table

    df = scan_table(spark, tables_dir("sf0.01"), "merchants", ["merchant_id", "merchant_tier"])
    assert df.columns == ["merchant_id", "merchant_tier"]
    assert "ReadSchema: struct<merchant_id:string,merchant_tier:string>" in plan_of(df)


def test_texts_of_close_names_are_compared_once(spark):
    # Made-up long names that share many pieces, as a chain's branches would.
    names = spark.createDataFrame([(f"harbourkitchen{ending}" * 4,) for ending in ("north", "south", "east")], "bare string")
    close = close_names(names)
    plan = plan_of(close)
    assert plan.index("levenshtein") < plan.index("HashAggregate")
    assert close.isEmpty()


def test_known_references_are_checked_without_moving_the_feed(spark):
    t = Tables(spark, tables_dir("sf0.001"))
    checked = split_valid_rows(t.transactions, t.merchants, t.terminals)
    assert "Exchange hashpartitioning" not in plan_of(checked)
    assert checked.count() == t.transactions.count()


def test_a_table_of_one_batch_is_read_without_merging(spark, tmp_path):
    t = Tables(spark, tables_dir("sf0.001"))
    table = str(tmp_path)
    once = upsert_transactions(spark, t.transactions, t.merchants, t.terminals, table).target
    assert "Exchange" not in plan_of(once)
    before = sorted(once.collect())
    twice = upsert_transactions(spark, t.transactions, t.merchants, t.terminals, table).target
    assert sorted(twice.collect()) == before
