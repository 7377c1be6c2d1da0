"""Merchant-level reports.

Transactions are skewed: one merchant can hold a large share of all rows.
So every report here aggregates the transactions per ``merchant_id`` first
(partial aggregation on the map side, so a hot merchant is pre-summed in
every task) and only then joins the one-row-per-merchant result to
``merchants``.  The join then moves one row per merchant instead of one row
per transaction and carries no skew.  Attributes such as tier or industry are
rolled up from the per-merchant partial sums and counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchant_analytics.functions.columns import (
    AMOUNT,
    APPROVED,
    FEE,
    REFUNDED,
    count_ratio,
    count_where,
    fraction,
    mean_of,
    money_sum,
    month_start,
    rounded_ratio,
    status_is,
    sum_where,
)
from merchant_analytics.operators.common import with_totals
from merchant_analytics.operators.ranking import rank_descending, top_k_sum


def _rows() -> F.Column:
    return F.count(F.lit(1))


def merchant_counts(tx: DataFrame) -> DataFrame:
    """Rows per merchant id (null is a group), busiest first."""
    return (
        tx.groupBy("merchant_id")
        .agg(_rows().alias("transaction_count"))
        .orderBy(F.col("transaction_count").desc(), F.col("merchant_id").asc_nulls_first())
    )


def merchant_values(tx: DataFrame) -> DataFrame:
    """Value per merchant id over every status, largest first (null sums first)."""
    return (
        tx.groupBy("merchant_id")
        .agg(money_sum(AMOUNT).alias("total_transaction_value"))
        .orderBy(F.col("total_transaction_value").desc_nulls_first(), F.col("merchant_id").asc_nulls_first())
    )


def top_merchants(tx: DataFrame, merchants: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` known merchants with the largest total value over every status.

    The sort and limit run as a per-task top-k followed by a merge of at most
    ``k`` rows per task.
    """
    per_merchant = tx.groupBy("merchant_id").agg(money_sum(AMOUNT).alias("net_transaction_value"))
    named = per_merchant.join(merchants.select("merchant_id", "merchant_name"), "merchant_id")
    return (
        named.select("merchant_id", "merchant_name", "net_transaction_value")
        .orderBy(F.col("net_transaction_value").desc_nulls_first(), F.col("merchant_id"))
        .limit(k)
    )


def _by_merchant_attribute(
    tx: DataFrame, merchants: DataFrame, attribute: str, measures: dict[str, F.Column]
) -> DataFrame:
    """Sum per-merchant partial measures up to a merchant attribute."""
    per_merchant = tx.groupBy("merchant_id").agg(*[m.alias(n) for n, m in measures.items()])
    joined = per_merchant.join(merchants.select("merchant_id", attribute), "merchant_id")
    return joined.groupBy(attribute).agg(*[F.sum(n).alias(n) for n in measures])


def avg_value_by_tier(tx: DataFrame, merchants: DataFrame) -> DataFrame:
    """Mean approved amount per merchant tier, weighted by transactions."""
    rolled = _by_merchant_attribute(
        tx.where(status_is(APPROVED)),
        merchants,
        "merchant_tier",
        {"_amount": F.sum(AMOUNT), "_amount_rows": F.count(AMOUNT)},
    )
    return rolled.select(
        "merchant_tier", mean_of("_amount", "_amount_rows").alias("avg_transaction_value")
    ).orderBy(F.col("merchant_tier").asc_nulls_last())


def fees_by_pricing_model(tx: DataFrame, merchants: DataFrame) -> DataFrame:
    """Approved and refunded fee revenue per the merchant's pricing model."""
    rolled = _by_merchant_attribute(
        tx.where(status_is(APPROVED, REFUNDED)),
        merchants,
        "pricing_model",
        {"_fee": F.sum(FEE), "_fee_rows": F.count(FEE), "txn_count": _rows()},
    )
    return rolled.select(
        "pricing_model",
        F.col("_fee").cast("decimal(20,2)").alias("total_fee_revenue"),
        mean_of("_fee", "_fee_rows").alias("avg_fee_per_txn"),
        F.col("txn_count").cast("bigint").alias("txn_count"),
    ).orderBy(F.col("total_fee_revenue").desc_nulls_first())


def refund_rate_by_tier(tx: DataFrame, merchants: DataFrame) -> DataFrame:
    """Refunded share of the known merchants' rows per tier, to 4 places, highest first."""
    rolled = _by_merchant_attribute(
        tx,
        merchants,
        "merchant_tier",
        {"refunded_count": count_where(status_is(REFUNDED)), "total_count": _rows()},
    )
    return rolled.select(
        "merchant_tier",
        F.col("refunded_count").cast("bigint").alias("refunded_count"),
        F.col("total_count").cast("bigint").alias("total_count"),
        count_ratio("refunded_count", "total_count", 4, "decimal(10,4)").alias("refund_rate"),
    ).orderBy(F.col("refund_rate").desc_nulls_first())


def fees_by_industry(tx: DataFrame, merchants: DataFrame) -> DataFrame:
    """Fee revenue and fees as a fraction of volume per industry (null is a group)."""
    rolled = _by_merchant_attribute(
        tx,
        merchants,
        "industry",
        {"_fee": F.sum(FEE), "_amount": F.sum(AMOUNT), "transaction_count": _rows()},
    )
    return rolled.select(
        "industry",
        F.col("_fee").cast("decimal(20,2)").alias("total_fee_revenue"),
        F.col("transaction_count").cast("bigint").alias("transaction_count"),
        rounded_ratio(
            F.col("_fee").cast("decimal(20,2)"), F.col("_amount").cast("decimal(20,2)"), 6, "decimal(38,6)"
        ).alias("avg_fee_pct_of_volume"),
    ).orderBy(F.col("total_fee_revenue").desc_nulls_first())


def monthly_fees_by_pricing_model(tx: DataFrame, merchants: DataFrame) -> DataFrame:
    """Fee revenue and count per month and the merchant's pricing model."""
    per_merchant_month = tx.groupBy("merchant_id", month_start().alias("month")).agg(
        F.sum(FEE).alias("_fee"), _rows().alias("_rows")
    )
    joined = per_merchant_month.join(merchants.select("merchant_id", "pricing_model"), "merchant_id")
    return (
        joined.groupBy("month", "pricing_model")
        .agg(
            F.sum("_fee").cast("decimal(20,2)").alias("total_fee_revenue"),
            F.sum("_rows").cast("bigint").alias("transaction_count"),
        )
        .orderBy(F.col("month").asc_nulls_last(), F.col("pricing_model").asc_nulls_last())
    )


def merchant_rank(tx: DataFrame, merchants: DataFrame) -> DataFrame:
    """Known merchants ranked by approved value; ties share a rank, a null total ranks first."""
    per_merchant = (
        tx.where(status_is(APPROVED))
        .groupBy("merchant_id")
        .agg(money_sum(AMOUNT).alias("total_transaction_value"))
        .join(merchants.select("merchant_id", "merchant_name"), "merchant_id")
        .select("merchant_id", "merchant_name", "total_transaction_value")
    )
    ranked = rank_descending(per_merchant, "total_transaction_value", "merchant_rank", nulls="first")
    return ranked.orderBy("merchant_rank", "merchant_id")


def high_refund_merchants(tx: DataFrame, merchants: DataFrame) -> DataFrame:
    """Merchants whose refund rate is strictly above the pooled rate.

    The pooled rate is rebuilt from the per-merchant counts (one scan of the
    transactions) and put beside every row as a single value, without a join.
    """
    per_merchant = tx.groupBy("merchant_id").agg(
        count_where(status_is(REFUNDED)).alias("_refunded"), _rows().alias("_rows")
    )
    pooled = per_merchant.agg(fraction(F.sum("_refunded"), F.sum("_rows")).alias("avg_refund_rate"))
    rates = per_merchant.select("merchant_id", fraction("_refunded", "_rows").alias("refund_rate"))
    flagged = (
        with_totals(rates, pooled)
        .where(F.col("refund_rate") > F.col("avg_refund_rate"))
        .join(merchants.select("merchant_id", "merchant_name"), "merchant_id")
    )
    return flagged.select("merchant_id", "merchant_name", "refund_rate", "avg_refund_rate").orderBy(
        F.col("refund_rate").desc(), F.col("merchant_id")
    )


def merchant_scorecard(tx: DataFrame, merchants: DataFrame) -> DataFrame:
    """One row per merchant: volume, approval, refund and fee figures and approved-value rank."""
    per_merchant = tx.groupBy("merchant_id").agg(
        _rows().alias("transaction_count"),
        count_where(status_is(APPROVED)).cast("bigint").alias("approved_count"),
        count_where(status_is(REFUNDED)).cast("bigint").alias("refunded_count"),
        sum_where(AMOUNT, status_is(APPROVED)).cast("decimal(20,2)").alias("approved_value"),
        money_sum(FEE).alias("total_fee"),
    )
    card = merchants.select("merchant_id", "merchant_name", "merchant_tier", "pricing_model").join(
        per_merchant, "merchant_id", "left"
    )
    card = card.select(
        "merchant_id",
        "merchant_name",
        "merchant_tier",
        "pricing_model",
        F.coalesce("transaction_count", F.lit(0)).cast("bigint").alias("transaction_count"),
        F.coalesce("approved_count", F.lit(0)).cast("bigint").alias("approved_count"),
        F.coalesce("refunded_count", F.lit(0)).cast("bigint").alias("refunded_count"),
        "approved_value",
        "total_fee",
        fraction("approved_count", "transaction_count").alias("approval_rate"),
        fraction("refunded_count", "transaction_count").alias("refund_rate"),
    )
    return rank_descending(card, "approved_value", "value_rank", nulls="none")


def terminal_activity(tx: DataFrame, terminals: DataFrame) -> DataFrame:
    """Every terminal, idle ones included, with its use; unknown terminals are ignored."""
    per_terminal = tx.groupBy("terminal_id").agg(
        _rows().alias("_rows"),
        sum_where(AMOUNT, status_is(APPROVED)).cast("decimal(20,2)").alias("approved_value"),
        F.min("transaction_timestamp").alias("first_seen"),
        F.max("transaction_timestamp").alias("last_seen"),
    )
    joined = terminals.select("terminal_id", "merchant_id", "terminal_type").join(per_terminal, "terminal_id", "left")
    return joined.select(
        "terminal_id",
        "merchant_id",
        "terminal_type",
        F.coalesce("_rows", F.lit(0)).cast("bigint").alias("transaction_count"),
        "approved_value",
        "first_seen",
        "last_seen",
    )


def terminal_type_mix(tx: DataFrame, terminals: DataFrame) -> DataFrame:
    """Per month and terminal type: transactions and approved value.

    Rows are summed per terminal and month first; the one-row-per-terminal
    type is joined to those sums and rolled up, so dirty type text stays its
    own group and transactions with an unknown terminal drop out.
    """
    per_terminal = tx.groupBy("terminal_id", month_start().alias("month")).agg(
        _rows().alias("_rows"), sum_where(AMOUNT, status_is(APPROVED)).alias("_approved")
    )
    typed = per_terminal.join(terminals.select("terminal_id", "terminal_type"), "terminal_id")
    return (
        typed.groupBy("month", "terminal_type")
        .agg(
            F.sum("_rows").cast("bigint").alias("transaction_count"),
            F.sum("_approved").cast("decimal(20,2)").alias("approved_value"),
        )
        .orderBy(F.col("month").asc_nulls_last(), F.col("terminal_type").asc_nulls_last())
    )


def merchant_value_concentration(tx: DataFrame, fractions: tuple[float, float] = (0.01, 0.10)) -> DataFrame:
    """Per month, the share of approved value held by the largest 1% and 10% of merchants.

    Merchants with a non-null approved value in the month count; the top
    fraction is the ``ceil(fraction * merchants)`` largest values.  The top
    sums come from :func:`top_k_sum`, so no month is ordered in one task
    however many merchants it has.  Shares are null when the month's value
    is 0.
    """
    small, large = fractions
    rows = tx.where(
        status_is(APPROVED) & F.col("merchant_id").isNotNull() & F.col("transaction_timestamp").isNotNull()
    )
    per_merchant = (
        rows.groupBy("merchant_id", month_start().alias("month"))
        .agg(money_sum(AMOUNT).alias("value"))
        .where(F.col("value").isNotNull())
    )
    months = per_merchant.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_merchants"), F.sum("value").cast("decimal(20,2)").alias("total_value")
    )
    sized = per_merchant.join(months, "month").withColumns(
        {
            "_k_small": F.ceil(F.col("active_merchants") * F.lit(small)).cast("bigint"),
            "_k_large": F.ceil(F.col("active_merchants") * F.lit(large)).cast("bigint"),
        }
    )
    tops = top_k_sum(sized, "month", "value", ["_k_small", "_k_large"])
    joined = months.join(tops, "month")
    return joined.select(
        "month",
        F.col("active_merchants").cast("bigint").alias("active_merchants"),
        "total_value",
        fraction("top__k_small", "total_value").alias("top_1pct_share"),
        fraction("top__k_large", "total_value").alias("top_10pct_share"),
    ).orderBy("month")


MERCHANT_COUNTS_SQL = """
SELECT merchant_id, count(*)::BIGINT AS transaction_count FROM transactions
GROUP BY merchant_id ORDER BY transaction_count DESC
"""

MERCHANT_VALUES_SQL = """
SELECT merchant_id, sum(transaction_amount)::DECIMAL(20,2) AS total_transaction_value FROM transactions
GROUP BY merchant_id ORDER BY total_transaction_value DESC NULLS FIRST
"""

AVG_VALUE_BY_TIER_SQL = """
SELECT m.merchant_tier, sum(t.transaction_amount)::DOUBLE / nullif(count(t.transaction_amount), 0)
       AS avg_transaction_value
FROM transactions t JOIN merchants m ON t.merchant_id = m.merchant_id
WHERE t.transaction_status = 'Approved' GROUP BY m.merchant_tier ORDER BY m.merchant_tier
"""

FEES_BY_PRICING_MODEL_SQL = """
SELECT m.pricing_model, sum(t.fee_amount)::DECIMAL(20,2) AS total_fee_revenue,
       sum(t.fee_amount)::DOUBLE / nullif(count(t.fee_amount), 0) AS avg_fee_per_txn,
       count(*)::BIGINT AS txn_count
FROM transactions t JOIN merchants m ON t.merchant_id = m.merchant_id
WHERE t.transaction_status IN ('Approved', 'Refunded')
GROUP BY m.pricing_model ORDER BY total_fee_revenue DESC NULLS FIRST
"""

# Half-away-from-zero rounding done on integers so it is exact:
# round(n / d, k) = sign * ((2 * |n| * 10^k + |d|) // (2 * |d|)) / 10^k.
REFUND_RATE_BY_TIER_SQL = """
SELECT m.merchant_tier,
       (count(*) FILTER (WHERE t.transaction_status = 'Refunded'))::BIGINT AS refunded_count,
       count(*)::BIGINT AS total_count,
       (((2 * (count(*) FILTER (WHERE t.transaction_status = 'Refunded'))::HUGEINT * 10000 + count(*))
          // (2 * count(*)))::DECIMAL(38,0) / 10000)::DECIMAL(10,4) AS refund_rate
FROM transactions t JOIN merchants m ON t.merchant_id = m.merchant_id
GROUP BY m.merchant_tier ORDER BY refund_rate DESC
"""

FEES_BY_INDUSTRY_SQL = """
WITH s AS (
  SELECT m.industry, sum(t.fee_amount) AS fee, sum(t.transaction_amount) AS amt, count(*) AS n
  FROM transactions t JOIN merchants m ON t.merchant_id = m.merchant_id GROUP BY m.industry
), c AS (
  SELECT industry, fee, amt, n, (fee * 100)::HUGEINT AS fc, (amt * 100)::HUGEINT AS ac FROM s
)
SELECT industry, fee::DECIMAL(20,2) AS total_fee_revenue, n::BIGINT AS transaction_count,
       CASE WHEN ac IS NULL OR ac = 0 THEN NULL
            ELSE (sign(fc) * sign(ac) * ((2 * abs(fc) * 1000000 + abs(ac)) // (2 * abs(ac))))::DECIMAL(38,0)
                 / 1000000 END::DECIMAL(38,6) AS avg_fee_pct_of_volume
FROM c ORDER BY total_fee_revenue DESC NULLS FIRST
"""

MONTHLY_FEES_BY_PRICING_MODEL_SQL = """
SELECT date_trunc('month', t.transaction_timestamp)::DATE AS month, m.pricing_model,
       sum(t.fee_amount)::DECIMAL(20,2) AS total_fee_revenue, count(*)::BIGINT AS transaction_count
FROM transactions t JOIN merchants m ON t.merchant_id = m.merchant_id
GROUP BY 1, 2 ORDER BY 1, 2
"""

TOP_MERCHANTS_SQL = """
SELECT t.merchant_id, m.merchant_name, sum(t.transaction_amount)::DECIMAL(20,2) AS net_transaction_value
FROM transactions t JOIN merchants m ON t.merchant_id = m.merchant_id
GROUP BY t.merchant_id, m.merchant_name ORDER BY net_transaction_value DESC NULLS FIRST, t.merchant_id LIMIT 10
"""

MERCHANT_RANK_SQL = """
WITH s AS (
  SELECT t.merchant_id, m.merchant_name, sum(t.transaction_amount)::DECIMAL(20,2) AS total_transaction_value
  FROM transactions t JOIN merchants m ON t.merchant_id = m.merchant_id
  WHERE t.transaction_status = 'Approved' GROUP BY t.merchant_id, m.merchant_name
)
SELECT merchant_id, merchant_name, total_transaction_value,
       (rank() OVER (ORDER BY total_transaction_value DESC NULLS FIRST))::INTEGER AS merchant_rank
FROM s ORDER BY merchant_rank, merchant_id
"""

HIGH_REFUND_MERCHANTS_SQL = """
WITH r AS (
  SELECT merchant_id,
         (count(*) FILTER (WHERE transaction_status = 'Refunded'))::DOUBLE / count(*) AS refund_rate
  FROM transactions GROUP BY merchant_id
), p AS (
  SELECT (count(*) FILTER (WHERE transaction_status = 'Refunded'))::DOUBLE / count(*) AS avg_refund_rate
  FROM transactions
)
SELECT r.merchant_id, m.merchant_name, r.refund_rate, p.avg_refund_rate
FROM r, p, merchants m
WHERE r.merchant_id = m.merchant_id AND r.refund_rate > p.avg_refund_rate
ORDER BY r.refund_rate DESC
"""

MERCHANT_SCORECARD_SQL = """
WITH s AS (
  SELECT merchant_id, count(*) AS n,
         count(*) FILTER (WHERE transaction_status = 'Approved') AS a,
         count(*) FILTER (WHERE transaction_status = 'Refunded') AS r,
         sum(transaction_amount) FILTER (WHERE transaction_status = 'Approved') AS av,
         sum(fee_amount) AS fee
  FROM transactions GROUP BY merchant_id
), c AS (
  SELECT m.merchant_id, m.merchant_name, m.merchant_tier, m.pricing_model,
         coalesce(s.n, 0)::BIGINT AS transaction_count, coalesce(s.a, 0)::BIGINT AS approved_count,
         coalesce(s.r, 0)::BIGINT AS refunded_count, s.av::DECIMAL(20,2) AS approved_value,
         s.fee::DECIMAL(20,2) AS total_fee
  FROM merchants m LEFT JOIN s ON m.merchant_id = s.merchant_id
)
SELECT *, approved_count::DOUBLE / nullif(transaction_count, 0) AS approval_rate,
       refunded_count::DOUBLE / nullif(transaction_count, 0) AS refund_rate,
       CASE WHEN approved_value IS NOT NULL THEN
         (SELECT count(*) FROM c c2 WHERE c2.approved_value > c.approved_value) + 1 END::INTEGER AS value_rank
FROM c
"""

TERMINAL_ACTIVITY_SQL = """
SELECT te.terminal_id, te.merchant_id, te.terminal_type,
       count(t.terminal_id)::BIGINT AS transaction_count,
       sum(t.transaction_amount) FILTER (WHERE t.transaction_status = 'Approved')::DECIMAL(20,2) AS approved_value,
       min(t.transaction_timestamp) AS first_seen, max(t.transaction_timestamp) AS last_seen
FROM terminals te LEFT JOIN transactions t ON t.terminal_id = te.terminal_id
GROUP BY te.terminal_id, te.merchant_id, te.terminal_type
"""

TERMINAL_TYPE_MIX_SQL = """
SELECT date_trunc('month', t.transaction_timestamp)::DATE AS month, te.terminal_type,
       count(*)::BIGINT AS transaction_count,
       sum(t.transaction_amount) FILTER (WHERE t.transaction_status = 'Approved')::DECIMAL(20,2) AS approved_value
FROM transactions t JOIN terminals te ON t.terminal_id = te.terminal_id
GROUP BY 1, 2 ORDER BY 1, 2
"""

MERCHANT_VALUE_CONCENTRATION_SQL = """
WITH v AS (
  SELECT merchant_id, date_trunc('month', transaction_timestamp)::DATE AS month, sum(transaction_amount) AS value
  FROM transactions
  WHERE transaction_status = 'Approved' AND merchant_id IS NOT NULL AND transaction_timestamp IS NOT NULL
  GROUP BY 1, 2 HAVING sum(transaction_amount) IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY value DESC) AS rn, count(*) OVER (PARTITION BY month) AS n
  FROM v
)
SELECT month, max(n)::BIGINT AS active_merchants, sum(value)::DECIMAL(20,2) AS total_value,
       (sum(value) FILTER (WHERE rn <= ceil(n * 0.01)))::DOUBLE / nullif(sum(value), 0)::DOUBLE AS top_1pct_share,
       (sum(value) FILTER (WHERE rn <= ceil(n * 0.10)))::DOUBLE / nullif(sum(value), 0)::DOUBLE AS top_10pct_share
FROM r GROUP BY month ORDER BY month
"""
