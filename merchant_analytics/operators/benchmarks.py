"""Industry figures by state that give no merchant's business away."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from merchant_analytics.functions.columns import AMOUNT, APPROVED, STATUS, SUM_TYPE, status_is
from merchant_analytics.operators.common import latest_arrivals


def publish_industry_benchmarks(tx: DataFrame, merchants: DataFrame, least_merchants: int = 5) -> DataFrame:
    """Merchants and approved value per industry and state, hidden where few merchants or a single one make them up.

    An industry's total less its published figures gives the sum of the hidden ones.  So more figures are hidden, the
    smallest first, until that sum gives nothing away either.
    """
    sales = latest_arrivals(tx, "merchant_id", AMOUNT, STATUS).where(status_is(APPROVED))
    own = sales.groupBy("merchant_id").agg(F.coalesce(F.sum(AMOUNT), F.lit(0)).cast(SUM_TYPE).alias("value"))
    places = merchants.groupBy("merchant_id").agg(F.max(F.struct("industry", "state")).alias("place"))
    figures = own.join(places, "merchant_id").groupBy("place.industry", "place.state").agg(
        F.count("*").alias("n"), F.sum("value").cast(SUM_TYPE).alias("value"), F.max("value").alias("largest")
    )

    def few(n: Column) -> Column:
        return n < least_merchants

    def dominated(largest: Column, value: Column) -> Column:
        return 2 * largest > value

    reason = F.when(few(F.col("n")), "few").when(dominated(F.col("largest"), F.col("value")), "dominated")
    # An industry has at most one row per state.
    industry = Window.partitionBy("industry")
    order = industry.orderBy(F.col("reason").isNull(), "n", "value", F.col("state").asc_nulls_first())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    open_before = few(F.sum("n").over(before)) | dominated(F.max("largest").over(before), F.sum("value").over(before))
    judged = figures.withColumn("reason", reason).withColumn("open", F.col("reason").isNotNull() | F.coalesce(open_before, F.lit(False)))
    outcome = F.coalesce("reason", F.when(F.min("open").over(order.rowsBetween(Window.unboundedPreceding, 0)), "protecting"), F.lit("published"))
    whole = F.sum("value").over(industry)
    tells = few(F.sum("n").over(industry)) | dominated(F.max("largest").over(industry), whole)
    shown = lambda c: F.when(F.col("outcome") == "published", F.col(c))
    return judged.select("*", outcome.alias("outcome"), F.when(~tells, whole).cast(SUM_TYPE).alias("industry_value")).select(
        "industry", "state", "outcome", shown("n").alias("merchant_count"), shown("value").alias("approved_value"), "industry_value"
    )
