"""What happened to merchants after their price changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from merchant_analytics.functions.columns import AMOUNT, APPROVED, EVENT_TIME, FEE, STATUS, SUM_TYPE, money_sum, status_is
from merchant_analytics.operators.common import latest_arrivals
from merchant_analytics.session import checkpoint_root


def repricing_impact(tx: DataFrame, price_profiles: DataFrame, days: int = 90) -> DataFrame:
    """Per price change, the merchant's sales and fees before and after, against the market.

    A price change is a profile whose pricing model or base rate differs from
    the merchant's profile before it.  The market is all merchants with
    profiles whose price never changed, in the same periods of ``days`` days.
    ``relative_growth`` is the merchant's growth over the market's.

    Daily sums are written once, at the call, since both sides read them.
    """
    in_order = Window.partitionBy("merchant_id").orderBy("created_at", "price_profile_id")
    differs = lambda c: ~F.col(c).eqNullSafe(F.lag(c).over(in_order))
    changed = (F.row_number().over(in_order) > 1) & (differs("pricing_model") | differs("base_rate"))
    profiles = price_profiles.withColumn("_changed", changed)
    changes = profiles.where("_changed").select("price_profile_id", "merchant_id", F.col("created_at").alias("changed_on"))
    steady = profiles.groupBy("merchant_id").agg(F.bool_or("_changed").alias("_changed")).where(~F.col("_changed"))

    checkpoint_root(tx.sparkSession)
    sales = latest_arrivals(tx, "merchant_id", EVENT_TIME, AMOUNT, FEE, STATUS).where(status_is(APPROVED))
    daily = (
        sales.groupBy("merchant_id", F.col(EVENT_TIME).cast("date").alias("day"))
        .agg(money_sum(AMOUNT).alias("value"), money_sum(FEE).alias("fee"))
        .checkpoint()
    )
    market = daily.join(steady, "merchant_id", "left_semi").groupBy("day").agg(money_sum("value").alias("value"))

    since = F.datediff("day", "changed_on")
    before, after = since.between(-days, -1), since.between(0, days - 1)
    total = lambda c, period: F.coalesce(F.sum(F.when(period, F.col(c))), F.lit(0)).cast(SUM_TYPE)
    own = (
        changes.join(daily, "merchant_id", "left")
        .groupBy("price_profile_id", "merchant_id", "changed_on")
        .agg(
            total("value", before).alias("value_before"),
            total("value", after).alias("value_after"),
            total("fee", before).alias("fee_before"),
            total("fee", after).alias("fee_after"),
        )
    )
    period = F.sequence(F.date_sub("changed_on", days), F.date_add("changed_on", days - 1))
    market_around = (
        changes.select("changed_on").distinct()
        .select("changed_on", F.explode(period).alias("day"))
        .join(market, "day", "left")
        .groupBy("changed_on")
        .agg(total("value", before).alias("market_before"), total("value", after).alias("market_after"))
    )
    return own.join(market_around, "changed_on").select(
        "price_profile_id",
        "merchant_id",
        "changed_on",
        "value_before",
        "value_after",
        "fee_before",
        "fee_after",
        "market_before",
        "market_after",
        _relative_growth("value_before", "value_after", "market_before", "market_after").alias("relative_growth"),
    )


def _relative_growth(*names: str) -> Column:
    before, after, market_before, market_after = [F.when(F.col(n) > 0, F.col(n).cast("double")) for n in names]
    return (after / before) / (market_after / market_before)


REPRICING_IMPACT_SQL = """
WITH p AS (
  SELECT *, row_number() OVER w > 1 AND (pricing_model IS DISTINCT FROM lag(pricing_model) OVER w
                                         OR base_rate IS DISTINCT FROM lag(base_rate) OVER w) AS changed
  FROM price_profiles WINDOW w AS (PARTITION BY merchant_id ORDER BY created_at, price_profile_id)
), s AS (
  SELECT merchant_id, transaction_timestamp::DATE AS day, transaction_amount AS value, fee_amount AS fee FROM (
    SELECT * FROM transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC) = 1
  ) WHERE transaction_status = 'Approved'
), m AS (
  SELECT day, sum(value) AS value FROM s
  WHERE merchant_id IN (SELECT merchant_id FROM p GROUP BY 1 HAVING NOT bool_or(changed)) GROUP BY 1
), o AS (
  SELECT p.price_profile_id, p.merchant_id, p.created_at AS changed_on,
         coalesce(sum(value) FILTER (WHERE day - p.created_at BETWEEN -90 AND -1), 0)::DECIMAL(20,2) AS value_before,
         coalesce(sum(value) FILTER (WHERE day - p.created_at BETWEEN 0 AND 89), 0)::DECIMAL(20,2) AS value_after,
         coalesce(sum(fee) FILTER (WHERE day - p.created_at BETWEEN -90 AND -1), 0)::DECIMAL(20,2) AS fee_before,
         coalesce(sum(fee) FILTER (WHERE day - p.created_at BETWEEN 0 AND 89), 0)::DECIMAL(20,2) AS fee_after
  FROM p LEFT JOIN s ON s.merchant_id = p.merchant_id WHERE changed GROUP BY 1, 2, 3
), a AS (
  SELECT c.changed_on,
         coalesce(sum(value) FILTER (WHERE day < c.changed_on), 0)::DECIMAL(20,2) AS market_before,
         coalesce(sum(value) FILTER (WHERE day >= c.changed_on), 0)::DECIMAL(20,2) AS market_after
  FROM (SELECT DISTINCT changed_on FROM o) c LEFT JOIN m ON day - c.changed_on BETWEEN -90 AND 89 GROUP BY 1
)
SELECT o.*, market_before, market_after,
       CASE WHEN value_before > 0 AND value_after > 0 AND market_before > 0 AND market_after > 0
            THEN (value_after::DOUBLE / value_before::DOUBLE) / (market_after::DOUBLE / market_before::DOUBLE)
       END AS relative_growth
FROM o JOIN a USING (changed_on)
"""
