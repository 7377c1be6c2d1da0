"""Merchant monthly profitability and the reports over price profiles.

The reports pair a transaction with *every* price profile of its merchant, so a
merchant with two profiles under one model counts each transaction twice.
Rather than joining the (skewed, large) transactions to the profiles row by
row, the transactions are first summed per merchant and month, and the
profiles are counted per merchant and model.  Joining those two small tables
and scaling the sums and counts by the profile multiplicity gives exactly
the paired-row result, while only one row per merchant-month is shuffled for
the join.  The stored profitability table instead takes one profile per
merchant and month, see :func:`profitability_at_month_end`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchant_analytics.functions.columns import AMOUNT, APPROVED, FEE, month_start, status_is
from merchant_analytics.operators.common import with_totals

PROFITABILITY_COLUMNS = [
    "merchant_id",
    "month",
    "number_of_transactions",
    "total_transaction_value",
    "merchant_service_fee",
    "avg_transaction_value",
    "pricing_model",
]


def profile_multiplicity(price_profiles: DataFrame) -> DataFrame:
    """Profiles per merchant and profile pricing model."""
    return price_profiles.groupBy("merchant_id", "pricing_model").agg(F.count(F.lit(1)).alias("_profiles"))


def approved_merchant_months(tx: DataFrame, month_filter: Column | None = None) -> DataFrame:
    """Approved rows summed per merchant and month, keeping the parts the reports need."""
    approved = tx.where(status_is(APPROVED))
    if month_filter is not None:
        approved = approved.where(month_filter)
    return approved.groupBy("merchant_id", month_start().alias("month")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(AMOUNT).alias("_amount_rows"),
        F.sum(AMOUNT).alias("_amount"),
        F.sum(FEE).alias("_fee"),
    )


def _figures(k: Column) -> list[Column]:
    """The report's figures from a merchant-month's sums, each transaction counted ``k`` times."""
    return [
        (F.col("_rows") * k).cast("int").alias("number_of_transactions"),
        (F.col("_amount") * k).cast("decimal(14,2)").alias("total_transaction_value"),
        (F.col("_fee") * k).cast("decimal(14,2)").alias("merchant_service_fee"),
        F.round(F.try_divide(F.col("_amount"), F.col("_amount_rows").cast("decimal(20,0)")), 2)
        .cast("decimal(10,2)")
        .alias("avg_transaction_value"),
    ]


def merchant_monthly_profitability(
    tx: DataFrame, price_profiles: DataFrame, month_filter: Column | None = None
) -> DataFrame:
    """Approved count, value, fee and mean value per merchant, month and profile model.

    ``avg_transaction_value`` is the exact total over the non-null amounts,
    rounded half away from zero to cents (the profile multiplicity cancels).
    ``month_filter`` restricts the transactions, e.g. to one month's
    timestamp range, before aggregation, so it reaches the scan.
    """
    monthly = approved_merchant_months(tx, month_filter)
    paired = monthly.join(profile_multiplicity(price_profiles), "merchant_id")
    return paired.select("merchant_id", "month", *_figures(F.col("_profiles")), "pricing_model")


def profitability_at_month_end(
    tx: DataFrame, price_profiles: DataFrame, month_filter: Column | None = None
) -> DataFrame:
    """Approved count, value, fee and mean value per merchant and month, with the pricing model then in force.

    That is the model of the merchant's latest profile created by the end of
    the month, or of its first profile if all came later (ties: greatest
    profile id).  Each transaction counts once, and (merchant, month) never
    repeats.  Merchants without a profile and rows without a timestamp are
    left out.
    """
    monthly = approved_merchant_months(tx, month_filter).where(F.col("month").isNotNull())
    profiles = price_profiles.select("merchant_id", "created_at", "price_profile_id", "pricing_model")
    in_time = F.col("created_at") <= F.last_day("month")
    day = F.unix_date("created_at")
    preference = F.struct(in_time, F.when(in_time, day).otherwise(-day), "price_profile_id", "pricing_model")
    chosen = monthly.join(profiles, "merchant_id").groupBy(*monthly.columns).agg(F.max(preference).alias("_profile"))
    return chosen.select("merchant_id", "month", *_figures(F.lit(1)), F.col("_profile.pricing_model").alias("pricing_model"))


def monthly_volume_by_pricing_model(tx: DataFrame, price_profiles: DataFrame) -> DataFrame:
    """Approved value and fees per month and profile pricing model."""
    monthly = approved_merchant_months(tx)
    paired = monthly.join(profile_multiplicity(price_profiles), "merchant_id")
    k = F.col("_profiles")
    return (
        paired.groupBy("month", "pricing_model")
        .agg(
            F.sum(F.col("_amount") * k).cast("decimal(20,2)").alias("total_transaction_value"),
            F.sum(F.col("_fee") * k).cast("decimal(20,2)").alias("merchant_service_fee"),
        )
        .orderBy(F.col("month").asc_nulls_last(), F.col("pricing_model").asc_nulls_last())
    )


def repricing_candidates(tx: DataFrame) -> DataFrame:
    """High-volume merchants paying a below-average fee rate.

    Benchmarks are the mean approved value over merchants and the unweighted
    mean of the merchants' fee rates.  The value test is exact
    (``total * merchants > sum of totals``); the rate mean is taken over exact
    decimal ratios so it does not depend on row order.
    """
    per_merchant = (
        tx.where(status_is(APPROVED))
        .groupBy("merchant_id")
        .agg(
            F.sum(AMOUNT).cast("decimal(20,2)").alias("total_transaction_value"),
            F.sum(FEE).cast("decimal(20,2)").alias("merchant_service_fee"),
        )
        .withColumn("_rate", F.try_divide(F.col("merchant_service_fee"), F.col("total_transaction_value")))
    )
    benchmarks = per_merchant.agg(
        F.sum("total_transaction_value").alias("_value_sum"),
        F.count("total_transaction_value").alias("_value_n"),
        F.avg("_rate").alias("_mean_rate"),
    )
    flagged = with_totals(per_merchant, benchmarks).where(
        (F.col("total_transaction_value") * F.col("_value_n") > F.col("_value_sum"))
        & (F.col("_rate") < F.col("_mean_rate"))
    )
    return flagged.select(
        "merchant_id",
        "total_transaction_value",
        "merchant_service_fee",
        (F.col("merchant_service_fee").cast("double") / F.col("total_transaction_value").cast("double")).alias(
            "fee_pct"
        ),
    ).orderBy(F.col("total_transaction_value").desc(), "merchant_id")


MERCHANT_MONTHLY_PROFITABILITY_SQL = """
WITH p AS (
  SELECT t.merchant_id, date_trunc('month', t.transaction_timestamp)::DATE AS month, pp.pricing_model,
         count(*) AS n, sum(t.transaction_amount) AS amt, sum(t.fee_amount) AS fee,
         count(t.transaction_amount) AS na
  FROM transactions t JOIN price_profiles pp ON t.merchant_id = pp.merchant_id
  WHERE t.transaction_status = 'Approved' GROUP BY 1, 2, 3
), c AS (SELECT *, (amt * 100)::HUGEINT AS ac FROM p)
SELECT merchant_id, month, n::INTEGER AS number_of_transactions, amt::DECIMAL(14,2) AS total_transaction_value,
       fee::DECIMAL(14,2) AS merchant_service_fee,
       CASE WHEN na = 0 THEN NULL
            ELSE (sign(ac) * ((2 * abs(ac) + na) // (2 * na)))::DECIMAL(38,0) / 100 END::DECIMAL(10,2)
           AS avg_transaction_value,
       pricing_model
FROM c
"""

MATERIALIZE_PROFITABILITY_SQL = """
WITH m AS (
  SELECT merchant_id, date_trunc('month', transaction_timestamp)::DATE AS month, count(*) AS n,
         sum(transaction_amount) AS amt, sum(fee_amount) AS fee, count(transaction_amount) AS na
  FROM transactions WHERE transaction_status = 'Approved' AND transaction_timestamp IS NOT NULL GROUP BY 1, 2
), p AS (
  SELECT m.*, pp.pricing_model, (amt * 100)::HUGEINT AS ac, row_number() OVER (
           PARTITION BY m.merchant_id, m.month
           ORDER BY pp.created_at > last_day(m.month),
                    CASE WHEN pp.created_at <= last_day(m.month) THEN pp.created_at END DESC,
                    pp.created_at, pp.price_profile_id DESC) AS choice
  FROM m JOIN price_profiles pp ON m.merchant_id = pp.merchant_id
)
SELECT merchant_id, month, n::INTEGER AS number_of_transactions, amt::DECIMAL(14,2) AS total_transaction_value,
       fee::DECIMAL(14,2) AS merchant_service_fee,
       CASE WHEN na = 0 THEN NULL
            ELSE (sign(ac) * ((2 * abs(ac) + na) // (2 * na)))::DECIMAL(38,0) / 100 END::DECIMAL(10,2)
           AS avg_transaction_value,
       pricing_model
FROM p WHERE choice = 1
"""

MONTHLY_VOLUME_BY_PRICING_MODEL_SQL = """
SELECT date_trunc('month', t.transaction_timestamp)::DATE AS month, pp.pricing_model,
       sum(t.transaction_amount)::DECIMAL(20,2) AS total_transaction_value,
       sum(t.fee_amount)::DECIMAL(20,2) AS merchant_service_fee
FROM transactions t JOIN price_profiles pp ON t.merchant_id = pp.merchant_id
WHERE t.transaction_status = 'Approved' GROUP BY 1, 2 ORDER BY 1, 2
"""

REPRICING_CANDIDATES_SQL = """
WITH s AS (
  SELECT merchant_id, sum(transaction_amount)::DECIMAL(20,2) AS total_transaction_value,
         sum(fee_amount)::DECIMAL(20,2) AS merchant_service_fee
  FROM transactions WHERE transaction_status = 'Approved' GROUP BY merchant_id
), r AS (
  SELECT *, CASE WHEN total_transaction_value <> 0
                 THEN merchant_service_fee::DECIMAL(38,18) / total_transaction_value END AS rate FROM s
)
SELECT merchant_id, total_transaction_value, merchant_service_fee,
       merchant_service_fee::DOUBLE / total_transaction_value::DOUBLE AS fee_pct
FROM r
WHERE total_transaction_value > (SELECT avg(total_transaction_value) FROM r)
  AND rate < (SELECT avg(rate) FROM r)
ORDER BY total_transaction_value DESC
"""
