"""Runnable reports: each takes a session and a tables folder and returns a lazy DataFrame.

These are the command-line and scheduler entry points of the read-only
reports.  They read the Parquet tables of one folder with their declared
schemas and apply the operator of the same name with its default
parameters.  Nothing runs until the caller acts on the result, but for
``merchant_rank``, ``merchant_scorecard``, ``repricing_impact``,
``churn_risk``, ``match_unlinked_refunds``, ``sales_forecast``, ``rolling_active_merchants``,
``merchant_segments`` and ``trading_name_groups``, which write down intermediate rows at the call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from merchant_analytics.operators import (
    active_days,
    anonymize,
    approximate,
    as_of,
    benchmarks,
    churn_model,
    decline_model as decline_models,
    fee_cube,
    forecast,
    kpis,
    level_shifts,
    merchants,
    overview,
    pricing,
    profiles,
    profiling,
    profitability,
    quality,
    reconciliation,
    refund_matching,
    refunds,
    repricing,
    segments,
    sessions,
    settlement,
    trading_names,
    trends,
)
from merchant_analytics.session import work_dir
from merchant_analytics.sources.tables import Tables


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


# Exploration


def preview_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overview.preview_transactions(_t(spark, tables_dir).transactions)


def preview_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overview.preview_merchants(_t(spark, tables_dir).merchants)


def transaction_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overview.transaction_count(_t(spark, tables_dir).transactions)


def count_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overview.count_by_status(_t(spark, tables_dir).transactions)


def count_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overview.count_by_channel(_t(spark, tables_dir).transactions)


def latest_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overview.latest_transactions(_t(spark, tables_dir).transactions)


def total_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overview.total_value(_t(spark, tables_dir).transactions)


def total_fees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overview.total_fees(_t(spark, tables_dir).transactions)


def status_counts_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overview.status_counts_wide(_t(spark, tables_dir).transactions)


def value_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overview.value_by_status(_t(spark, tables_dir).transactions)


def fees_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overview.fees_by_status(_t(spark, tables_dir).transactions)


# KPIs


def avg_approved_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.avg_approved_amount(_t(spark, tables_dir).transactions)


def approval_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.approval_rate(_t(spark, tables_dir).transactions)


def refund_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.refund_share(_t(spark, tables_dir).transactions)


def monthly_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.monthly_count(_t(spark, tables_dir).transactions)


def monthly_net_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.monthly_net_value(_t(spark, tables_dir).transactions)


def monthly_fees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.monthly_fees(_t(spark, tables_dir).transactions)


def monthly_refund_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.monthly_refund_impact(_t(spark, tables_dir).transactions)


def value_by_payment_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.value_by_payment_method(_t(spark, tables_dir).transactions)


def avg_value_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.avg_value_by_channel(_t(spark, tables_dir).transactions)


def executive_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.executive_dashboard(_t(spark, tables_dir).transactions)


def payment_method_profitability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.payment_method_profitability(_t(spark, tables_dir).transactions)


def late_arrival_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.late_arrival_months(_t(spark, tables_dir).transactions)


# Merchants


def merchant_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merchants.merchant_counts(_t(spark, tables_dir).transactions)


def merchant_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merchants.merchant_values(_t(spark, tables_dir).transactions)


def top_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return merchants.top_merchants(t.transactions, t.merchants)


def avg_value_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return merchants.avg_value_by_tier(t.transactions, t.merchants)


def fees_by_pricing_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return merchants.fees_by_pricing_model(t.transactions, t.merchants)


def refund_rate_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return merchants.refund_rate_by_tier(t.transactions, t.merchants)


def fees_by_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return merchants.fees_by_industry(t.transactions, t.merchants)


def monthly_fees_by_pricing_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return merchants.monthly_fees_by_pricing_model(t.transactions, t.merchants)


def merchant_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return merchants.merchant_rank(t.transactions, t.merchants)


def high_refund_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return merchants.high_refund_merchants(t.transactions, t.merchants)


def merchant_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return merchants.merchant_scorecard(t.transactions, t.merchants)


def terminal_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return merchants.terminal_activity(t.transactions, t.terminals)


def merchant_value_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merchants.merchant_value_concentration(_t(spark, tables_dir).transactions)


def terminal_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return merchants.terminal_type_mix(t.transactions, t.terminals)


# Trends


def merchant_monthly_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.merchant_monthly_value(_t(spark, tables_dir).transactions)


def declining_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.declining_merchants(_t(spark, tables_dir).transactions)


def merchant_decline_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return trends.merchant_decline_months(t.transactions, t.merchants)


def month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.month_over_month(_t(spark, tables_dir).transactions)


def industry_month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return trends.industry_month_over_month(t.transactions, t.merchants)


def two_step_decline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.two_step_decline(_t(spark, tables_dir).transactions)


def decline_streak(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.decline_streak(_t(spark, tables_dir).transactions)


def rolling_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.rolling_average(_t(spark, tables_dir).transactions)


def volume_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.volume_anomalies(_t(spark, tables_dir).transactions)


def merchant_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.merchant_churn(_t(spark, tables_dir).transactions)


def monthly_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.monthly_retention_cohorts(_t(spark, tables_dir).transactions)


# Profitability


def merchant_monthly_profitability(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return profitability.merchant_monthly_profitability(t.transactions, t.price_profiles)


def monthly_volume_by_pricing_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return profitability.monthly_volume_by_pricing_model(t.transactions, t.price_profiles)


def repricing_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profitability.repricing_candidates(_t(spark, tables_dir).transactions)


# Pricing, profiles and profiling


def decline_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.decline_risk(_t(spark, tables_dir).transactions)


def fee_rule_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return pricing.fee_rule_variance(t.transactions, t.merchants)


def current_price_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.current_price_profiles(_t(spark, tables_dir).price_profiles)


def profile_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return profiles.profile_mismatches(t.price_profiles, t.merchants)


def merchant_fee_rate_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return profiles.merchant_fee_rate_drift(t.transactions, t.price_profiles)


def value_counts(
    spark: SparkSession, tables_dir: str, table: str = "merchants", column: str = "merchant_tier"
) -> DataFrame:
    return profiling.value_counts(_t(spark, tables_dir).read(table), column)


def crosstab_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.crosstab_shares(
        _t(spark, tables_dir).merchants, "merchant_tier", "pricing_model", ["SmartCharge", "SFR"]
    )


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return quality.data_quality_report(
        {
            "merchants": t.merchants,
            "terminals": t.terminals,
            "price_profiles": t.price_profiles,
            "transactions": t.transactions,
        }
    )


# Approximate aggregates and the decline model


def approx_active_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_active_merchants(_t(spark, tables_dir).transactions)


def approx_amount_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_amount_percentiles(_t(spark, tables_dir).transactions)


def approx_top_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_top_merchants(_t(spark, tables_dir).transactions)


def decline_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decline_models.decline_model(_t(spark, tables_dir).transactions)


def churn_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn_model.churn_risk(_t(spark, tables_dir).transactions)


# Refunds and settlement


def refund_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return refunds.refund_reconciliation(t.transactions, t.refund_notices)


def chargeback_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return refunds.chargeback_exposure(t.transactions, t.refund_notices)


def daily_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return settlement.daily_settlement(_t(spark, tables_dir).transactions)


def duplicate_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return settlement.duplicate_charges(_t(spark, tables_dir).transactions)


def repricing_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return repricing.repricing_impact(t.transactions, t.price_profiles)


def price_in_force(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return as_of.price_in_force(t.transactions, t.price_profiles)


def match_unlinked_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return refund_matching.match_unlinked_refunds(t.transactions, t.refund_notices)


def sales_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return level_shifts.sales_level_shifts(_t(spark, tables_dir).transactions)


def terminal_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.terminal_sessions(_t(spark, tables_dir).transactions)


def fee_revenue_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return fee_cube.fee_revenue_cube(t.transactions, t.merchants)


def sales_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.sales_forecast(_t(spark, tables_dir).transactions)


def rolling_active_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise every day of the feed in a new folder and answer from these summaries."""
    path = work_dir(spark, "daily-merchants")
    active_days.add_daily_summaries(_t(spark, tables_dir).transactions, path)
    return active_days.rolling_active_merchants(spark.read.parquet(path))


def merchant_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.merchant_segments(_t(spark, tables_dir).transactions)


def publish_industry_benchmarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return benchmarks.publish_industry_benchmarks(t.transactions, t.merchants)


# External report


def external_report_by_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anonymize.external_report_by_industry(_t(spark, tables_dir).external_report)


def trading_name_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trading_names.trading_name_groups(_t(spark, tables_dir).external_report)


def reconcile_external_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reconciliation.reconcile_external_report(t.external_report, t.transactions, t.merchants)
