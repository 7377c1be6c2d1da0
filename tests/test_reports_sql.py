"""Every report with expected-result SQL matches DuckDB over the same tables, on regular and odd data."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, rows_of_duck, rows_of_spark
from conftest import duck_for, tables_dir
from merchant_analytics import batch_jobs, reports
from merchant_analytics.operators import (
    anonymize,
    as_of,
    fee_cube,
    kpis,
    merchants,
    overview,
    profiles,
    profiling,
    profitability,
    reconciliation,
    refunds,
    repricing,
    sessions,
    settlement,
    trends,
)

SQL_MODULES = [reconciliation, as_of, fee_cube, sessions, refunds, repricing, settlement, overview, kpis, merchants, trends, profitability, profiles, profiling, anonymize]


def _cases():
    cases = []
    for module in SQL_MODULES:
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                query = name[: -len("_SQL")].lower()
                runner = getattr(reports, query, None) or getattr(batch_jobs, query)
                cases.append((query, runner, getattr(module, name)))
    return cases


CASES = _cases()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,runner,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, query, runner, sql):
    path = tables_dir(folder)
    actual = rows_of_spark(runner(spark, path))
    expected = rows_of_duck(duck_for(path), sql)
    assert_same_rows(actual, expected)


def test_every_report_has_a_case():
    assert len(CASES) >= 50


@pytest.mark.parametrize("query,runner,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_with_one_hot_merchant(spark, skewed_tables, query, runner, sql):
    actual = rows_of_spark(runner(spark, skewed_tables))
    expected = rows_of_duck(duck_for(skewed_tables), sql)
    assert_same_rows(actual, expected)


@pytest.fixture
def other_settings(spark):
    """A session in another time zone with ANSI mode off, restored afterwards."""
    saved = {k: spark.conf.get(k) for k in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled")}
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    yield spark
    for k, v in saved.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("query,runner,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_in_another_zone_without_ansi(other_settings, query, runner, sql):
    path = tables_dir("odd")
    actual = rows_of_spark(runner(other_settings, path))
    expected = rows_of_duck(duck_for(path), sql)
    assert_same_rows(actual, expected)
