"""The sale behind refunds whose notice names none.

A refund takes the nearest earlier sale that still covers it, and earlier refunds
choose first.  A merchant's time is cut into stretches of a bounded number of
transactions.  Refunds first choose within their own stretch, all stretches at
once; those left over then move one stretch back at a time.  A stretch so meets
refunds in the order of time, which gives the same pairs as one pass over the merchant.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchant_analytics.functions.columns import AMOUNT, APPROVED, EVENT_TIME, REFUNDED, STATUS, status_is
from merchant_analytics.operators.common import latest_arrivals, stored
from merchant_analytics.operators.refunds import refunded_per_sale, refunds_with_sales

_STRETCH = ["merchant_id", "stretch"]
_PAIRS = "merchant_id string, stretch long, transaction_id string, sale_transaction_id string, cents long"


def choose_sales(group: pa.Table) -> pa.Table:
    """Let the refunds of one stretch choose in the order of time; ``cents`` is a sale's balance or a refund's value."""
    sales = group.filter(pc.invert(group["is_refund"])).sort_by([(EVENT_TIME, "ascending"), ("transaction_id", "descending")])
    refunds = group.filter(group["is_refund"]).sort_by([(EVENT_TIME, "ascending"), ("transaction_id", "ascending")])
    balance = sales["cents"].to_numpy().copy()
    ends = np.searchsorted(sales[EVENT_TIME].to_numpy(), refunds[EVENT_TIME].to_numpy(), "right")
    chosen: list[int | None] = []
    for value, end in zip(refunds["cents"].to_numpy(), ends):
        found, size = None, 64
        while end > 0 and found is None:
            start = max(0, end - size)
            if len(fits := np.flatnonzero(balance[start:end] >= value)):
                found = start + fits[-1]
            end, size = start, 4 * size
        chosen.append(found)
        if found is not None:
            balance[found] -= value
    ids = sales["transaction_id"].take(pa.array(chosen, pa.int64()))
    return refunds.select(["merchant_id", "stretch", "transaction_id", "cents"]).add_column(3, "sale_transaction_id", ids)


def _in_stretches(events: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """Events of merchants with refunds, numbered by stretches of whole hours with about ``size`` of them, and the stretches.

    A stretch has ``highest_before``, the largest balance in any earlier one.
    """
    hour = F.date_trunc("hour", EVENT_TIME).cast("timestamp_ntz").alias("hour")
    refund = F.col("is_refund")
    hours = events.groupBy("merchant_id", hour).agg(
        F.count("*").alias("n"), F.count_if(refund).alias("refunds"), F.max(F.when(~refund, F.col("cents"))).alias("highest")
    )
    merchant = Window.partitionBy("merchant_id")
    run = merchant.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hours = hours.withColumns({"all": F.sum("refunds").over(merchant), "part": F.floor((F.sum("n").over(run) - F.col("n")) / size)}).where("all > 0")
    hours = hours.withColumn("stretch", F.dense_rank().over(merchant.orderBy("part")).cast("long"))
    before = merchant.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = hours.groupBy(*_STRETCH).agg(F.max("highest").alias("highest")).withColumn("highest_before", F.max("highest").over(before))
    numbered = events.withColumn("hour", F.date_trunc("hour", EVENT_TIME).cast("timestamp_ntz")).join(hours.select("merchant_id", "hour", "stretch"), ["merchant_id", "hour"])
    return numbered.drop("hour"), stretches.select(*_STRETCH, "highest_before")


def _worth_matching(events: DataFrame) -> DataFrame:
    """The refunds, and the sales that are old and large enough for at least one refund of their merchant."""
    known = events.where(F.col("merchant_id").isNotNull() & F.col(EVENT_TIME).isNotNull() & F.col("cents").isNotNull())
    bounds = known.where("is_refund").groupBy("merchant_id").agg(F.max(EVENT_TIME).alias("last"), F.min("cents").alias("least"))
    fits = (F.col(EVENT_TIME) <= F.col("last")) & (F.col("cents") >= F.col("least"))
    return known.join(stored(bounds, "refund-bounds"), "merchant_id").where(F.col("is_refund") | fits).select(*events.columns)


def match_unlinked_refunds(tx: DataFrame, notices: DataFrame, stretch_size: int = 100_000) -> DataFrame:
    """Every refund whose notice is missing or names no sale, with the sale it is charged to, else null.

    A sale can be charged up to its amount less the refunds that name it.  ``stretch_size`` bounds the
    transactions that a task looks at together, beside those of one hour; it changes no result.
    """
    latest = latest_arrivals(tx, "merchant_id", EVENT_TIME, AMOUNT, STATUS).where(status_is(APPROVED, REFUNDED))
    refunds = refunds_with_sales(latest, notices)
    unlinked = refunds.where(F.col("original_transaction_id").isNull()).drop("original_transaction_id")
    named = refunded_per_sale(refunds)
    sales = latest.where(status_is(APPROVED)).join(named, F.col("transaction_id") == F.col("_sale"), "left")
    cents = lambda c: (c * 100).cast("long").alias("cents")
    columns = ["merchant_id", "transaction_id", EVENT_TIME]
    events = sales.select(*columns, cents(F.coalesce(AMOUNT, F.lit(0)) - F.coalesce("_refunded", F.lit(0))), F.lit(False).alias("is_refund")).unionByName(
        unlinked.withColumnRenamed("refund_transaction_id", "transaction_id").select(*columns, cents(F.col("refund_value")), F.lit(True).alias("is_refund"))
    )
    # All of this is by transaction, so written down in one go it moves the transactions once.
    events = stored(events, "refund-matching")
    numbered, stretches = _in_stretches(stored(_worth_matching(events), "refund-candidates"), stretch_size)
    numbered, stretches = stored(numbered, "refund-stretches"), stored(stretches, "refund-stretch-balances")
    offered, waiting = numbered.where(~F.col("is_refund")), numbered.where("is_refund")
    pairs = None
    while True:
        open_now = offered.join(waiting.select(*_STRETCH).distinct(), _STRETCH, "left_semi")
        if pairs is not None:
            charged = pairs.groupBy(F.col("sale_transaction_id").alias("transaction_id")).agg(F.sum("cents").alias("charged"))
            open_now = open_now.join(charged, "transaction_id", "left").withColumn("cents", F.col("cents") - F.coalesce("charged", F.lit(0))).drop("charged")
        tried = stored(open_now.unionByName(waiting).groupBy(*_STRETCH).applyInArrow(choose_sales, _PAIRS), "refund-choices")
        found = tried.where(F.col("sale_transaction_id").isNotNull())
        pairs = found if pairs is None else pairs.unionByName(found)
        # Only refunds that some earlier sale may cover go on.
        left = tried.where(F.col("sale_transaction_id").isNull()).join(stretches, _STRETCH).where(F.col("highest_before") >= F.col("cents"))
        if left.isEmpty():
            break
        waiting = left.select(*_STRETCH, "transaction_id").withColumn("stretch", F.col("stretch") - 1)
        waiting = waiting.join(numbered.where("is_refund").drop("stretch", "merchant_id"), "transaction_id").select(*numbered.columns)
    matched = pairs.select("transaction_id", "sale_transaction_id")
    value = (F.col("cents").cast("decimal(12,0)") / 100).cast("decimal(10,2)").alias("refund_value")
    refunds = events.where("is_refund").join(matched, "transaction_id", "left")
    return refunds.select(F.col("transaction_id").alias("refund_transaction_id"), "merchant_id", value, "sale_transaction_id")
