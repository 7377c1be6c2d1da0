"""Fee revenue over all combinations of merchant attributes and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchant_analytics.functions.columns import AMOUNT, FEE, money_sum, month_start

DIMENSIONS = ["merchant_tier", "pricing_model", "industry", "month"]


def fee_revenue_cube(tx: DataFrame, merchants: DataFrame) -> DataFrame:
    """Transactions, fees and value for every subset of tier, pricing model, industry and month.

    ``dimensions`` names the subset, so a subtotal can be told from a group whose value is null.  Transactions are
    summed per merchant and month first; only these sums meet the merchants and are spread over the subsets.
    """
    monthly = tx.groupBy("merchant_id", month_start().alias("month")).agg(
        F.count("*").alias("n"), F.sum(FEE).alias("fees"), F.sum(AMOUNT).alias("value")
    )
    known = monthly.join(merchants.select("merchant_id", *DIMENSIONS[:3]), "merchant_id")
    named = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in DIMENSIONS])
    cube = known.cube(*DIMENSIONS).agg(
        named.alias("named"), F.sum("n").alias("transaction_count"), money_sum("fees").alias("total_fee_revenue"), money_sum("value").alias("total_value")
    )
    dimensions = F.when(F.col("named") == "", "total").otherwise(F.col("named"))
    return cube.select(dimensions.alias("dimensions"), *DIMENSIONS, "transaction_count", "total_fee_revenue", "total_value")


FEE_REVENUE_CUBE_SQL = """
WITH j AS (
  SELECT m.merchant_tier, m.pricing_model, m.industry, date_trunc('month', t.transaction_timestamp)::DATE AS month,
         t.fee_amount, t.transaction_amount
  FROM transactions t JOIN merchants m USING (merchant_id)
)
SELECT coalesce(nullif(concat_ws(',', CASE WHEN grouping(merchant_tier) = 0 THEN 'merchant_tier' END,
                                      CASE WHEN grouping(pricing_model) = 0 THEN 'pricing_model' END,
                                      CASE WHEN grouping(industry) = 0 THEN 'industry' END,
                                      CASE WHEN grouping(month) = 0 THEN 'month' END), ''), 'total') AS dimensions,
       merchant_tier, pricing_model, industry, month, count(*) AS transaction_count,
       sum(fee_amount)::DECIMAL(20,2) AS total_fee_revenue, sum(transaction_amount)::DECIMAL(20,2) AS total_value
FROM j GROUP BY CUBE (merchant_tier, pricing_model, industry, month)
"""
