"""What merchants are paid per day, and sales that look charged twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchant_analytics.functions.columns import AMOUNT, APPROVED, EVENT_TIME, FEE, REFUNDED, STATUS, SUM_TYPE, status_is
from merchant_analytics.operators.common import latest_arrivals


def daily_settlement(tx: DataFrame) -> DataFrame:
    """Per merchant and day of arrival, the net amount, the payout and the debt carried on.

    An approved row is worth its amount less its fee, a refund costs its
    amount.  A later row of the same transaction first takes back what the row
    before it was worth.  A merchant whose balance is negative is paid nothing
    until later days have made up for it.
    """
    nothing = F.lit(0).cast("decimal(10,2)")
    amount, fee = F.coalesce(AMOUNT, nothing), F.coalesce(FEE, nothing)
    worth = F.when(status_is(APPROVED), amount - fee).when(status_is(REFUNDED), -F.abs(amount)).otherwise(nothing)
    arrivals = tx.select("transaction_id", "received_at", "merchant_id", worth.alias("worth"))
    in_order = Window.partitionBy("transaction_id").orderBy("received_at")
    before = F.lag(F.struct("received_at", "merchant_id", "worth")).over(in_order)
    # Copies follow each other and are equal, so the first of them meets the arrival before.
    changes = arrivals.withColumn("before", before).where(
        F.col("before").isNull() | (F.col("before.received_at") < F.col("received_at"))
    )
    credit = F.struct("merchant_id", F.col("worth").alias("amount"))
    reversal = F.struct(F.col("before.merchant_id").alias("merchant_id"), (-F.col("before.worth")).alias("amount"))
    entries = changes.select(
        F.col("received_at").cast("date").alias("settlement_date"), F.explode(F.array(credit, reversal)).alias("e")
    ).where(F.col("e.merchant_id").isNotNull())
    daily = entries.groupBy(F.col("e.merchant_id").alias("merchant_id"), "settlement_date").agg(
        F.sum("e.amount").cast(SUM_TYPE).alias("net_amount")
    )
    # A balance that is cut to zero whenever it is positive equals the running
    # sum less the highest that sum has been, so it needs no row-by-row state.
    by_day = Window.partitionBy("merchant_id").orderBy("settlement_date")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = daily.withColumn("_sum", F.sum("net_amount").over(so_far))
    peak = F.greatest(F.max("_sum").over(so_far), F.lit(0))
    closed = summed.withColumn("closing_balance", (F.col("_sum") - peak).cast(SUM_TYPE))
    opened = closed.withColumn("opening_balance", F.coalesce(F.lag("closing_balance").over(by_day), F.lit(0)))
    payout = F.col("opening_balance") + F.col("net_amount") - F.col("closing_balance")
    return opened.select(
        "merchant_id",
        "settlement_date",
        F.col("opening_balance").cast(SUM_TYPE).alias("opening_balance"),
        "net_amount",
        payout.cast(SUM_TYPE).alias("payout"),
        "closing_balance",
    )


def duplicate_charges(tx: DataFrame, minutes: int = 10) -> DataFrame:
    """Approved sales that follow an equal one of the same merchant within some minutes.

    Equal sales agree in merchant, payment method and amount.  They are
    compared day by day, so a merchant with very many equal sales is spread
    over many tasks; sales just before midnight are also shown to the next day.
    """
    sales = latest_arrivals(tx, "merchant_id", "payment_method", AMOUNT, EVENT_TIME, STATUS).where(
        status_is(APPROVED) & (F.col(AMOUNT) > 0) & F.col("merchant_id").isNotNull() & F.col(EVENT_TIME).isNotNull()
    )
    gap = F.make_dt_interval(mins=F.lit(minutes))
    own_day, reached_day = F.col(EVENT_TIME).cast("date"), (F.col(EVENT_TIME) + gap).cast("date")
    shown = sales.withColumn("_day", F.explode(F.array_distinct(F.array(own_day, reached_day))))
    equal = Window.partitionBy("merchant_id", "payment_method", AMOUNT, "_day").orderBy(EVENT_TIME, "transaction_id")
    return (
        shown.withColumn("previous_transaction_id", F.lag("transaction_id").over(equal))
        .withColumn("_previous_time", F.lag(EVENT_TIME).over(equal))
        .where((F.col("_day") == own_day) & (F.col(EVENT_TIME) <= F.col("_previous_time") + gap))
        .select("transaction_id", "previous_transaction_id", "merchant_id", "payment_method", AMOUNT, EVENT_TIME)
    )


DAILY_SETTLEMENT_SQL = """
WITH RECURSIVE a AS (
  SELECT DISTINCT transaction_id, received_at, merchant_id,
         CASE transaction_status WHEN 'Approved' THEN coalesce(transaction_amount, 0) - coalesce(fee_amount, 0)
                                 WHEN 'Refunded' THEN -abs(coalesce(transaction_amount, 0)) ELSE 0 END AS worth
  FROM transactions
), b AS (
  SELECT *, row_number() OVER w AS n, lag(merchant_id) OVER w AS old_merchant, lag(worth) OVER w AS old_worth
  FROM a WINDOW w AS (PARTITION BY transaction_id ORDER BY received_at)
), e AS (
  SELECT merchant_id, received_at::DATE AS settlement_date, worth FROM b
  UNION ALL SELECT old_merchant, received_at::DATE, -old_worth FROM b WHERE n > 1
), d AS (
  SELECT merchant_id, settlement_date, sum(worth)::DECIMAL(20,2) AS net,
         row_number() OVER (PARTITION BY merchant_id ORDER BY settlement_date) AS n
  FROM e WHERE merchant_id IS NOT NULL GROUP BY 1, 2
), s AS (
  SELECT merchant_id, settlement_date, n, 0::DECIMAL(20,2) AS opening, net,
         greatest(net, 0)::DECIMAL(20,2) AS payout, least(net, 0)::DECIMAL(20,2) AS closing
  FROM d WHERE n = 1
  UNION ALL
  SELECT d.merchant_id, d.settlement_date, d.n, s.closing, d.net,
         greatest(s.closing + d.net, 0)::DECIMAL(20,2), least(s.closing + d.net, 0)::DECIMAL(20,2)
  FROM s JOIN d ON d.merchant_id = s.merchant_id AND d.n = s.n + 1
)
SELECT merchant_id, settlement_date, opening AS opening_balance, net AS net_amount, payout, closing AS closing_balance
FROM s
"""

DUPLICATE_CHARGES_SQL = """
WITH s AS (
  SELECT * FROM (
    SELECT * FROM transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC) = 1
  ) WHERE transaction_status = 'Approved' AND transaction_amount > 0
      AND merchant_id IS NOT NULL AND transaction_timestamp IS NOT NULL
), p AS (
  SELECT *, lag(transaction_id) OVER w AS previous_transaction_id, lag(transaction_timestamp) OVER w AS previous_time
  FROM s WINDOW w AS (PARTITION BY merchant_id, payment_method, transaction_amount
                      ORDER BY transaction_timestamp, transaction_id)
)
SELECT transaction_id, previous_transaction_id, merchant_id, payment_method, transaction_amount, transaction_timestamp
FROM p WHERE transaction_timestamp <= previous_time + INTERVAL 10 MINUTE
"""
