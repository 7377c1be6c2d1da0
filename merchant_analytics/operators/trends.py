"""Month-over-month trends per merchant.

All trend reports share one shape: sum the transactions per merchant and
calendar month (one shuffle, with map-side partial sums so a busy merchant
is pre-aggregated in every task), then run a window partitioned by merchant
over the monthly rows (a second, much smaller shuffle of at most one row per
merchant and month).  "Previous" always means the previous month present for
that merchant: gaps are skipped, not filled.  Months are ordered ascending
with a null month last.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from merchant_analytics.functions.columns import (
    AMOUNT,
    APPROVED,
    DECLINED,
    money_sum,
    month_start,
    month_start_ts,
    percent_change,
    status_is,
    status_is_not,
)
from merchant_analytics.operators.common import with_totals


def monthly_totals(tx: DataFrame, value_col: str = "monthly_value", month: Column | None = None) -> DataFrame:
    """Sum of amounts per merchant and month (nulls skipped; null merchant is a group)."""
    month = month_start() if month is None else month
    return tx.groupBy("merchant_id", month.alias("month")).agg(money_sum(AMOUNT).alias(value_col))


def _by_merchant() -> Window:
    return Window.partitionBy("merchant_id").orderBy(F.col("month").asc_nulls_last())


def merchant_monthly_value(tx: DataFrame) -> DataFrame:
    """Total value per merchant and month (month as a timestamp), every status."""
    return monthly_totals(tx, "monthly_amount", month_start_ts())


def declining_merchants(tx: DataFrame) -> DataFrame:
    """Merchants with some month whose value is strictly below the previous month present."""
    monthly = monthly_totals(tx)
    prev = F.lag("monthly_value").over(_by_merchant())
    return (
        monthly.withColumn("_prev", prev)
        .where(F.col("monthly_value") < F.col("_prev"))
        .select("merchant_id")
        .distinct()
    )


def merchant_decline_months(tx: DataFrame, merchants: DataFrame) -> DataFrame:
    """Months where a known merchant's non-declined value fell, with the change."""
    monthly = monthly_totals(tx.where(status_is_not(DECLINED)), "monthly_amount")
    known = monthly.join(merchants.select("merchant_id", "merchant_name"), "merchant_id")
    with_prev = known.withColumn("prev_month_value", F.lag("monthly_amount").over(_by_merchant()))
    return (
        with_prev.where(F.col("monthly_amount") < F.col("prev_month_value"))
        .select(
            "merchant_id",
            "merchant_name",
            "month",
            "monthly_amount",
            "prev_month_value",
            (F.col("monthly_amount") - F.col("prev_month_value")).cast("decimal(21,2)").alias("change_absolute"),
            percent_change("monthly_amount", "prev_month_value").alias("change_pct"),
        )
        .orderBy("merchant_id", F.col("month").asc_nulls_last())
    )


def approved_monthly(tx: DataFrame) -> DataFrame:
    """Approved value per merchant and month, the input of the approved-value trends."""
    return monthly_totals(tx.where(status_is(APPROVED)))


def month_over_month(tx: DataFrame) -> DataFrame:
    """Every merchant-month of approved value with the previous month present and the change."""
    monthly = approved_monthly(tx)
    with_prev = monthly.withColumn("prev_month_value", F.lag("monthly_value").over(_by_merchant()))
    return with_prev.select(
        "merchant_id",
        "month",
        "monthly_value",
        "prev_month_value",
        (F.col("monthly_value") - F.col("prev_month_value")).cast("decimal(21,2)").alias("change_value"),
        percent_change("monthly_value", "prev_month_value").alias("change_pct"),
    ).orderBy(F.col("merchant_id").asc_nulls_first(), F.col("month").asc_nulls_last())


def industry_month_over_month(tx: DataFrame, merchants: DataFrame) -> DataFrame:
    """Approved value per merchant industry and month, with the previous month present and the change.

    Transactions are summed per merchant and month first, joined to the
    merchants' industry (one row per merchant) and rolled up, so the window
    runs over one row per industry and month; a null industry is a group and
    transactions of unknown merchants drop out.
    """
    monthly = approved_monthly(tx).join(merchants.select("merchant_id", "industry"), "merchant_id")
    by_industry = monthly.groupBy("industry", "month").agg(
        F.sum("monthly_value").cast("decimal(20,2)").alias("monthly_value")
    )
    w = Window.partitionBy("industry").orderBy(F.col("month").asc_nulls_last())
    with_prev = by_industry.withColumn("prev_month_value", F.lag("monthly_value").over(w))
    return with_prev.select(
        "industry",
        "month",
        "monthly_value",
        "prev_month_value",
        (F.col("monthly_value") - F.col("prev_month_value")).cast("decimal(21,2)").alias("change_value"),
        percent_change("monthly_value", "prev_month_value").alias("change_pct"),
    ).orderBy(F.col("industry").asc_nulls_first(), F.col("month").asc_nulls_last())


def two_step_decline(tx: DataFrame) -> DataFrame:
    """Merchant-months that end two successive drops: value < previous < the one before."""
    monthly = approved_monthly(tx)
    w = _by_merchant()
    prev1 = F.lag("monthly_value", 1).over(w)
    prev2 = F.lag("monthly_value", 2).over(w)
    return (
        monthly.select("merchant_id", "month", "monthly_value", prev1.alias("_p1"), prev2.alias("_p2"))
        .where((F.col("monthly_value") < F.col("_p1")) & (F.col("_p1") < F.col("_p2")))
        .select("merchant_id", "month", "monthly_value")
    )


def decline_streak(tx: DataFrame, n: int = 3) -> DataFrame:
    """Merchant-months that end ``n`` consecutive drops (``n + 1`` strictly falling values)."""
    if n < 1:
        raise ValueError("n must be at least 1")
    monthly = approved_monthly(tx)
    w = _by_merchant()
    drop = F.coalesce(F.col("monthly_value") < F.lag("monthly_value").over(w), F.lit(False)).cast("int")
    flagged = monthly.withColumn("_drop", drop)
    streak = F.sum("_drop").over(w.rowsBetween(1 - n, 0))
    return flagged.withColumn("_streak", streak).where(F.col("_streak") == n).select(
        "merchant_id", "month", "monthly_value"
    )


def rolling_average(tx: DataFrame, n: int = 3) -> DataFrame:
    """Each merchant-month's approved value with the mean of it and up to ``n - 1`` previous months."""
    monthly = approved_monthly(tx)
    frame = _by_merchant().rowsBetween(1 - n, 0)
    mean = F.sum("monthly_value").over(frame).cast("double") / F.count("monthly_value").over(frame)
    return monthly.select("merchant_id", "month", "monthly_value", mean.alias("rolling_3_month_avg")).orderBy(
        F.col("merchant_id").asc_nulls_first(), F.col("month").asc_nulls_last()
    )


def volume_anomalies(tx: DataFrame, low: Decimal = Decimal("0.5"), high: Decimal = Decimal("2.0")) -> DataFrame:
    """Merchant-months far below or above the mean of the three previous months present.

    Compared as exact decimals, so a ratio equal to a limit is no anomaly.
    """
    rows = tx.where(
        status_is(APPROVED) & F.col("merchant_id").isNotNull() & F.col("transaction_timestamp").isNotNull()
    )
    monthly = approved_monthly(rows)
    w = _by_merchant()
    lags = [F.lag("monthly_value", i).over(w) for i in (1, 2, 3)]
    with_base = monthly.select(
        "merchant_id", "month", "monthly_value", *[lag.alias(f"_p{i}") for i, lag in enumerate(lags, 1)]
    ).where(F.col("_p1").isNotNull() & F.col("_p2").isNotNull() & F.col("_p3").isNotNull())
    base_sum = F.col("_p1") + F.col("_p2") + F.col("_p3")
    tripled = F.col("monthly_value") * 3
    scored = with_base.where(base_sum > 0).select(
        "merchant_id",
        "month",
        "monthly_value",
        (base_sum.cast("double") / 3).alias("baseline"),
        (F.col("monthly_value").cast("double") * 3 / base_sum.cast("double")).alias("ratio"),
        F.when(tripled < base_sum * F.lit(low), "drop").when(tripled > base_sum * F.lit(high), "spike").alias("direction"),
    )
    return scored.where(F.col("direction").isNotNull())


def _active_months(tx: DataFrame) -> DataFrame:
    """Distinct (merchant, month) with an approved row; null merchants and times left out."""
    return (
        tx.where(
            status_is(APPROVED) & F.col("merchant_id").isNotNull() & F.col("transaction_timestamp").isNotNull()
        )
        .select("merchant_id", month_start().alias("month"))
        .distinct()
    )


def merchant_churn(tx: DataFrame, k: int = 3) -> DataFrame:
    """Merchants whose last approved month is at least ``k`` months before the latest month of data."""
    active = _active_months(tx)
    spans = active.groupBy("merchant_id").agg(
        F.min("month").alias("first_active_month"), F.max("month").alias("last_active_month")
    )
    latest = spans.agg(F.max("last_active_month").alias("_latest"))
    inactive = F.months_between(F.col("_latest"), F.col("last_active_month")).cast("int")
    return (
        with_totals(spans, latest)
        .select("merchant_id", "first_active_month", "last_active_month", inactive.alias("months_inactive"))
        .where(F.col("months_inactive") >= k)
    )


def monthly_retention_cohorts(tx: DataFrame) -> DataFrame:
    """Of the merchants first active in a month, how many are active in each later month.

    Every cohort gets a row for each month up to the latest month of data,
    also when no merchant of the cohort was active (count 0).  The month grid
    is built from the cohort table, which has at most one row per month.
    """
    active = _active_months(tx)
    first = active.groupBy("merchant_id").agg(F.min("month").alias("cohort_month"))
    cohorts = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    latest = active.agg(F.max("month").alias("_latest"))
    grid = with_totals(cohorts, latest).select(
        "cohort_month",
        "cohort_size",
        F.explode(F.sequence("cohort_month", "_latest", F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    counts = (
        active.join(first, "merchant_id")
        .groupBy("cohort_month", "month")
        .agg(F.count(F.lit(1)).alias("active_merchants"))
    )
    out = grid.join(counts, ["cohort_month", "month"], "left")
    return out.select(
        "cohort_month",
        "month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        F.coalesce("active_merchants", F.lit(0)).cast("bigint").alias("active_merchants"),
        (F.coalesce("active_merchants", F.lit(0)) / F.col("cohort_size")).cast("double").alias("retention_rate"),
    )


MERCHANT_MONTHLY_VALUE_SQL = """
SELECT merchant_id, date_trunc('month', transaction_timestamp)::TIMESTAMP AS month,
       sum(transaction_amount)::DECIMAL(20,2) AS monthly_amount
FROM transactions GROUP BY 1, 2
"""

DECLINING_MERCHANTS_SQL = """
WITH m AS (
  SELECT merchant_id, date_trunc('month', transaction_timestamp)::DATE AS month, sum(transaction_amount) AS v
  FROM transactions GROUP BY 1, 2
), l AS (
  SELECT merchant_id, v, lag(v) OVER (PARTITION BY merchant_id ORDER BY month ASC NULLS LAST) AS p FROM m
)
SELECT DISTINCT merchant_id FROM l WHERE v < p
"""

MERCHANT_DECLINE_MONTHS_SQL = """
WITH m AS (
  SELECT t.merchant_id, mm.merchant_name, date_trunc('month', t.transaction_timestamp)::DATE AS month,
         sum(t.transaction_amount)::DECIMAL(20,2) AS monthly_amount
  FROM transactions t JOIN merchants mm ON t.merchant_id = mm.merchant_id
  WHERE t.transaction_status IS DISTINCT FROM 'Declined' GROUP BY 1, 2, 3
), l AS (
  SELECT *, lag(monthly_amount) OVER (PARTITION BY merchant_id ORDER BY month ASC NULLS LAST) AS prev_month_value
  FROM m
), c AS (
  SELECT *, (monthly_amount - prev_month_value)::DECIMAL(21,2) AS change_absolute,
         ((monthly_amount - prev_month_value) * 100)::HUGEINT AS n, (prev_month_value * 100)::HUGEINT AS d
  FROM l WHERE monthly_amount < prev_month_value
)
SELECT merchant_id, merchant_name, month, monthly_amount, prev_month_value, change_absolute,
       CASE WHEN d = 0 THEN NULL
            ELSE (sign(n) * sign(d) * ((2 * abs(n) * 10000 + abs(d)) // (2 * abs(d))))::DECIMAL(38,0) / 100
       END::DECIMAL(38,2) AS change_pct
FROM c ORDER BY merchant_id, month
"""

MONTH_OVER_MONTH_SQL = """
WITH m AS (
  SELECT merchant_id, date_trunc('month', transaction_timestamp)::DATE AS month,
         sum(transaction_amount)::DECIMAL(20,2) AS monthly_value
  FROM transactions WHERE transaction_status = 'Approved' GROUP BY 1, 2
), l AS (
  SELECT *, lag(monthly_value) OVER (PARTITION BY merchant_id ORDER BY month ASC NULLS LAST) AS prev_month_value
  FROM m
), c AS (
  SELECT *, (monthly_value - prev_month_value)::DECIMAL(21,2) AS change_value,
         ((monthly_value - prev_month_value) * 100)::HUGEINT AS n, (prev_month_value * 100)::HUGEINT AS d
  FROM l
)
SELECT merchant_id, month, monthly_value, prev_month_value, change_value,
       CASE WHEN d = 0 OR d IS NULL THEN NULL
            ELSE (sign(n) * sign(d) * ((2 * abs(n) * 10000 + abs(d)) // (2 * abs(d))))::DECIMAL(38,0) / 100
       END::DECIMAL(38,2) AS change_pct
FROM c ORDER BY merchant_id NULLS FIRST, month
"""

TWO_STEP_DECLINE_SQL = """
WITH m AS (
  SELECT merchant_id, date_trunc('month', transaction_timestamp)::DATE AS month,
         sum(transaction_amount)::DECIMAL(20,2) AS monthly_value
  FROM transactions WHERE transaction_status = 'Approved' GROUP BY 1, 2
), l AS (
  SELECT *, lag(monthly_value, 1) OVER w AS p1, lag(monthly_value, 2) OVER w AS p2
  FROM m WINDOW w AS (PARTITION BY merchant_id ORDER BY month ASC NULLS LAST)
)
SELECT merchant_id, month, monthly_value FROM l WHERE monthly_value < p1 AND p1 < p2
"""

DECLINE_STREAK_SQL = """
WITH m AS (
  SELECT merchant_id, date_trunc('month', transaction_timestamp)::DATE AS month,
         sum(transaction_amount)::DECIMAL(20,2) AS monthly_value
  FROM transactions WHERE transaction_status = 'Approved' GROUP BY 1, 2
), l AS (
  SELECT *, lag(monthly_value, 1) OVER w AS p1, lag(monthly_value, 2) OVER w AS p2,
         lag(monthly_value, 3) OVER w AS p3
  FROM m WINDOW w AS (PARTITION BY merchant_id ORDER BY month ASC NULLS LAST)
)
SELECT merchant_id, month, monthly_value FROM l WHERE monthly_value < p1 AND p1 < p2 AND p2 < p3
"""

ROLLING_AVERAGE_SQL = """
WITH m AS (
  SELECT merchant_id, date_trunc('month', transaction_timestamp)::DATE AS month,
         sum(transaction_amount)::DECIMAL(20,2) AS monthly_value
  FROM transactions WHERE transaction_status = 'Approved' GROUP BY 1, 2
)
SELECT merchant_id, month, monthly_value,
       sum(monthly_value) OVER w::DOUBLE / count(monthly_value) OVER w AS rolling_3_month_avg
FROM m WINDOW w AS (PARTITION BY merchant_id ORDER BY month ASC NULLS LAST ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
ORDER BY merchant_id NULLS FIRST, month
"""

VOLUME_ANOMALIES_SQL = """
WITH m AS (
  SELECT merchant_id, date_trunc('month', transaction_timestamp)::DATE AS month,
         sum(transaction_amount)::DECIMAL(20,2) AS monthly_value
  FROM transactions
  WHERE transaction_status = 'Approved' AND merchant_id IS NOT NULL AND transaction_timestamp IS NOT NULL
  GROUP BY 1, 2
), l AS (
  SELECT *, lag(monthly_value, 1) OVER w AS p1, lag(monthly_value, 2) OVER w AS p2,
         lag(monthly_value, 3) OVER w AS p3
  FROM m WINDOW w AS (PARTITION BY merchant_id ORDER BY month)
), s AS (
  SELECT merchant_id, month, monthly_value, (p1 + p2 + p3)::DOUBLE / 3 AS baseline,
         monthly_value::DOUBLE * 3 / (p1 + p2 + p3)::DOUBLE AS ratio, p1 + p2 + p3 AS base_sum
  FROM l WHERE p1 IS NOT NULL AND p2 IS NOT NULL AND p3 IS NOT NULL AND (p1 + p2 + p3) > 0
)
SELECT merchant_id, month, monthly_value, baseline, ratio,
       CASE WHEN 6 * monthly_value < base_sum THEN 'drop' ELSE 'spike' END AS direction
FROM s WHERE 6 * monthly_value < base_sum OR 3 * monthly_value > 2 * base_sum
"""

MERCHANT_CHURN_SQL = """
WITH a AS (
  SELECT merchant_id, date_trunc('month', transaction_timestamp)::DATE AS month FROM transactions
  WHERE transaction_status = 'Approved' AND merchant_id IS NOT NULL AND transaction_timestamp IS NOT NULL
), s AS (
  SELECT merchant_id, min(month) AS first_active_month, max(month) AS last_active_month FROM a GROUP BY 1
), c AS (
  SELECT s.*, (date_diff('month', last_active_month, (SELECT max(month) FROM a)))::INTEGER AS months_inactive FROM s
)
SELECT * FROM c WHERE months_inactive >= 3
"""

MONTHLY_RETENTION_COHORTS_SQL = """
WITH a AS (
  SELECT DISTINCT merchant_id, date_trunc('month', transaction_timestamp)::DATE AS month FROM transactions
  WHERE transaction_status = 'Approved' AND merchant_id IS NOT NULL AND transaction_timestamp IS NOT NULL
), f AS (
  SELECT merchant_id, min(month) AS cohort_month FROM a GROUP BY 1
), c AS (
  SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1
), g AS (
  SELECT c.cohort_month, c.cohort_size, unnest(generate_series(c.cohort_month,
         (SELECT max(month) FROM a), INTERVAL 1 MONTH))::DATE AS month FROM c
), n AS (
  SELECT f.cohort_month, a.month, count(*) AS active FROM a JOIN f USING (merchant_id) GROUP BY 1, 2
)
SELECT g.cohort_month, g.month, date_diff('month', g.cohort_month, g.month)::INTEGER AS months_since,
       g.cohort_size::BIGINT AS cohort_size, coalesce(n.active, 0)::BIGINT AS active_merchants,
       coalesce(n.active, 0)::DOUBLE / g.cohort_size AS retention_rate
FROM g LEFT JOIN n ON g.cohort_month = n.cohort_month AND g.month = n.month
"""

INDUSTRY_MONTH_OVER_MONTH_SQL = """
WITH m AS (
  SELECT mm.industry, date_trunc('month', t.transaction_timestamp)::DATE AS month,
         sum(t.transaction_amount)::DECIMAL(20,2) AS monthly_value
  FROM transactions t JOIN merchants mm ON t.merchant_id = mm.merchant_id
  WHERE t.transaction_status = 'Approved' GROUP BY 1, 2
), l AS (
  SELECT *, lag(monthly_value) OVER (PARTITION BY industry ORDER BY month ASC NULLS LAST) AS prev_month_value FROM m
), c AS (
  SELECT *, (monthly_value - prev_month_value)::DECIMAL(21,2) AS change_value,
         ((monthly_value - prev_month_value) * 100)::HUGEINT AS n, (prev_month_value * 100)::HUGEINT AS d
  FROM l
)
SELECT industry, month, monthly_value, prev_month_value, change_value,
       CASE WHEN d = 0 OR d IS NULL THEN NULL
            ELSE (sign(n) * sign(d) * ((2 * abs(n) * 10000 + abs(d)) // (2 * abs(d))))::DECIMAL(38,0) / 100
       END::DECIMAL(38,2) AS change_pct
FROM c ORDER BY industry NULLS FIRST, month
"""
