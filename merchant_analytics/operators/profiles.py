"""Price profiles in force and their agreement with the merchant records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchant_analytics.functions.columns import AMOUNT, APPROVED, FEE, money_sum, month_start, status_is


def current_price_profiles(price_profiles: DataFrame) -> DataFrame:
    """Per merchant, the most recently created profile (ties: greatest profile id).

    A ``max`` over a struct led by the ordering keys picks the row in one
    hash aggregation, with partial maxima on the map side, instead of a
    sort-based window.
    """
    ordered = F.struct("created_at", "price_profile_id", "pricing_model", "merchant_tier", "base_rate")
    latest = price_profiles.groupBy("merchant_id").agg(F.max(ordered).alias("_p"))
    return latest.select(
        F.col("_p.price_profile_id").alias("price_profile_id"),
        "merchant_id",
        F.col("_p.pricing_model").alias("pricing_model"),
        F.col("_p.merchant_tier").alias("merchant_tier"),
        F.col("_p.base_rate").alias("base_rate"),
        F.col("_p.created_at").alias("created_at"),
    )


def profile_mismatches(price_profiles: DataFrame, merchants: DataFrame) -> DataFrame:
    """Merchants without a profile, or whose current profile disagrees on model or tier."""
    current = current_price_profiles(price_profiles).select(
        "merchant_id",
        F.col("pricing_model").alias("profile_pricing_model"),
        F.col("merchant_tier").alias("profile_tier"),
        F.lit(True).alias("_has_profile"),
    )
    joined = merchants.select(
        "merchant_id", F.col("pricing_model").alias("merchant_pricing_model"), "merchant_tier"
    ).join(current, "merchant_id", "left")
    model_differs = ~F.col("merchant_pricing_model").eqNullSafe(F.col("profile_pricing_model"))
    tier_differs = ~F.col("merchant_tier").eqNullSafe(F.col("profile_tier"))
    issue = (
        F.when(F.col("_has_profile").isNull(), "no_profile")
        .when(model_differs & tier_differs, "model_and_tier")
        .when(model_differs, "model")
        .when(tier_differs, "tier")
    )
    return joined.select(
        "merchant_id",
        issue.alias("issue"),
        "merchant_pricing_model",
        "profile_pricing_model",
        "merchant_tier",
        "profile_tier",
    ).where(F.col("issue").isNotNull())


CURRENT_PRICE_PROFILES_SQL = """
SELECT price_profile_id, merchant_id, pricing_model, merchant_tier, base_rate, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY created_at DESC, price_profile_id DESC) AS rn
  FROM price_profiles
) WHERE rn = 1
"""

PROFILE_MISMATCHES_SQL = """
WITH c AS (
  SELECT merchant_id, pricing_model, merchant_tier FROM (
    SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY created_at DESC, price_profile_id DESC) AS rn
    FROM price_profiles
  ) WHERE rn = 1
), j AS (
  SELECT m.merchant_id, m.pricing_model AS merchant_pricing_model, c.pricing_model AS profile_pricing_model,
         m.merchant_tier, c.merchant_tier AS profile_tier, c.merchant_id IS NOT NULL AS has_profile,
         m.pricing_model IS DISTINCT FROM c.pricing_model AS md, m.merchant_tier IS DISTINCT FROM c.merchant_tier AS td
  FROM merchants m LEFT JOIN c ON m.merchant_id = c.merchant_id
)
SELECT merchant_id,
       CASE WHEN NOT has_profile THEN 'no_profile' WHEN md AND td THEN 'model_and_tier'
            WHEN md THEN 'model' ELSE 'tier' END AS issue,
       merchant_pricing_model, profile_pricing_model, merchant_tier, profile_tier
FROM j WHERE NOT has_profile OR md OR td
"""


def merchant_fee_rate_drift(tx: DataFrame, price_profiles: DataFrame) -> DataFrame:
    """Per merchant and month, the fee rate actually charged against the current profile's rate.

    Approved rows with an amount and a fee are summed per merchant and month
    first; the one-row-per-merchant current profile is then joined to those
    sums, so no transaction row is joined.  ``effective_rate`` is fees over
    value, rounded half away from zero to 6 places (null for a zero value);
    ``rate_gap`` is that rate less the profile's ``base_rate``.  Merchants
    without a profile keep their rows with null profile columns.
    """
    approved = tx.where(
        status_is(APPROVED) & F.col("merchant_id").isNotNull() & F.col(AMOUNT).isNotNull() & F.col(FEE).isNotNull()
    )
    monthly = approved.groupBy("merchant_id", month_start().alias("month")).agg(
        money_sum(AMOUNT).alias("approved_value"), money_sum(FEE).alias("charged_fee")
    )
    current = current_price_profiles(price_profiles).select(
        "merchant_id", F.col("pricing_model").alias("profile_pricing_model"), "base_rate"
    )
    rate = F.round(F.try_divide(F.col("charged_fee"), F.col("approved_value")), 6).cast("decimal(38,6)")
    joined = monthly.join(current, "merchant_id", "left").withColumn("effective_rate", rate)
    return joined.select(
        "merchant_id",
        "month",
        "approved_value",
        "charged_fee",
        "effective_rate",
        "profile_pricing_model",
        "base_rate",
        (F.col("effective_rate") - F.col("base_rate")).cast("decimal(38,6)").alias("rate_gap"),
    )


MERCHANT_FEE_RATE_DRIFT_SQL = """
WITH m AS (
  SELECT merchant_id, date_trunc('month', transaction_timestamp)::DATE AS month,
         sum(transaction_amount)::DECIMAL(20,2) AS approved_value, sum(fee_amount)::DECIMAL(20,2) AS charged_fee
  FROM transactions
  WHERE transaction_status = 'Approved' AND merchant_id IS NOT NULL
    AND transaction_amount IS NOT NULL AND fee_amount IS NOT NULL
  GROUP BY 1, 2
), c AS (
  SELECT merchant_id, pricing_model AS profile_pricing_model, base_rate FROM (
    SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY created_at DESC, price_profile_id DESC) AS rn
    FROM price_profiles
  ) WHERE rn = 1
), r AS (
  SELECT m.*, c.profile_pricing_model, c.base_rate,
         (charged_fee * 100)::HUGEINT AS f, (approved_value * 100)::HUGEINT AS v
  FROM m LEFT JOIN c ON m.merchant_id = c.merchant_id
), e AS (
  SELECT *, CASE WHEN v = 0 THEN NULL
                 ELSE (sign(f) * sign(v) * ((2 * abs(f) * 1000000 + abs(v)) // (2 * abs(v))))::DECIMAL(38,0) / 1000000
            END::DECIMAL(38,6) AS effective_rate
  FROM r
)
SELECT merchant_id, month, approved_value, charged_fee, effective_rate, profile_pricing_model, base_rate,
       (effective_rate - base_rate)::DECIMAL(38,6) AS rate_gap
FROM e
"""
