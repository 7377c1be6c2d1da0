"""Distribution summaries of a table: value counts and contingency shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchant_analytics.operators.common import with_totals


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows and share of each non-null value of ``column``, most frequent first."""
    present = df.where(F.col(column).isNotNull())
    counts = present.groupBy(F.col(column).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("_total"))
    return (
        with_totals(counts, total)
        .select("value", "n", (F.col("n") / F.col("_total")).cast("double").alias("share"))
        .orderBy(F.col("n").desc(), "value")
    )


def crosstab_shares(df: DataFrame, row: str, column: str, values: list[str]) -> DataFrame:
    """Per ``row`` value, the share of rows under each of ``values`` of ``column``; rows sum to 1.

    Rows with a null ``row`` or a ``column`` outside ``values`` are left out.
    The pivot values are given, so Spark needs no extra pass to find them.
    """
    kept = df.where(F.col(row).isNotNull() & F.col(column).isin(*values))
    pivoted = kept.groupBy(row).pivot(column, values).count().na.fill(0, subset=values)
    total = sum((F.col(f"`{v}`") for v in values), F.lit(0))
    return pivoted.select(row, *[(F.col(f"`{v}`") / total).cast("double").alias(v) for v in values])


VALUE_COUNTS_SQL = """
SELECT merchant_tier AS value, count(*)::BIGINT AS n, count(*)::DOUBLE / sum(count(*)) OVER () AS share
FROM merchants WHERE merchant_tier IS NOT NULL GROUP BY 1 ORDER BY n DESC
"""

CROSSTAB_SHARES_SQL = """
SELECT merchant_tier,
       (count(*) FILTER (WHERE pricing_model = 'SmartCharge'))::DOUBLE / count(*) AS SmartCharge,
       (count(*) FILTER (WHERE pricing_model = 'SFR'))::DOUBLE / count(*) AS SFR
FROM merchants WHERE merchant_tier IS NOT NULL AND pricing_model IN ('SmartCharge', 'SFR')
GROUP BY merchant_tier
"""
