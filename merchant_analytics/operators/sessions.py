"""Trading sessions of terminals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchant_analytics.functions.columns import AMOUNT, APPROVED, EVENT_TIME, STATUS, SUM_TYPE, status_is
from merchant_analytics.operators.common import latest_arrivals


def terminal_sessions(tx: DataFrame, gap_hours: int = 4) -> DataFrame:
    """Each terminal's runs of approved sales in which none comes more than ``gap_hours`` after the one before.

    Sales are merged into sessions within each task first, so a busy terminal sends few rows.
    """
    sales = latest_arrivals(tx, "terminal_id", EVENT_TIME, AMOUNT, STATUS).where(status_is(APPROVED) & F.col(EVENT_TIME).isNotNull())
    # A window ends before its gap is over; the extra microsecond lets a gap of the exact length go on.
    session = F.session_window(EVENT_TIME, f"{gap_hours} hours 1 microsecond")
    found = sales.groupBy("terminal_id", session).agg(
        F.min(EVENT_TIME).alias("session_start"),
        F.max(EVENT_TIME).alias("session_end"),
        F.count("*").alias("sale_count"),
        F.coalesce(F.sum(AMOUNT), F.lit(0)).cast(SUM_TYPE).alias("total_value"),
    )
    return found.drop("session_window")


TERMINAL_SESSIONS_SQL = """
WITH s AS (
  SELECT * FROM (
    SELECT * FROM transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC) = 1
  ) WHERE transaction_status = 'Approved' AND transaction_timestamp IS NOT NULL
), g AS (
  SELECT *, coalesce(transaction_timestamp - lag(transaction_timestamp) OVER w > INTERVAL 4 HOUR, true)::INT AS opens
  FROM s WINDOW w AS (PARTITION BY terminal_id ORDER BY transaction_timestamp)
), n AS (
  SELECT *, sum(opens) OVER (PARTITION BY terminal_id ORDER BY transaction_timestamp) AS session FROM g
)
SELECT terminal_id, min(transaction_timestamp) AS session_start, max(transaction_timestamp) AS session_end,
       count(*) AS sale_count, coalesce(sum(transaction_amount), 0)::DECIMAL(20,2) AS total_value
FROM n GROUP BY terminal_id, session
"""
