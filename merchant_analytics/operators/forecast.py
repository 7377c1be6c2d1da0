"""Forecast of each merchant's sales by exponential smoothing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchant_analytics.functions.columns import AMOUNT, APPROVED, EVENT_TIME, STATUS, SUM_TYPE, status_is
from merchant_analytics.operators.common import latest_arrivals, stored


def _smoothed(values: Column, weight: float) -> Column:
    """Level and mean absolute error of the forecasts so far, folded over a merchant's monthly values.

    The first months count alike; later ones keep at least ``weight``.  A first value is as uncertain as half of itself.
    """
    start = F.struct(F.lit(0.0).alias("level"), F.lit(0.0).alias("error"), F.lit(0).alias("months"))

    def step(x: Column, value: Column) -> Column:
        share = F.greatest(F.lit(1.0) / (x["months"] + 1), F.lit(weight))
        missed = F.when(x["months"] == 0, F.abs(value) / 2).otherwise(F.abs(value - x["level"]))
        return F.struct(
            (x["level"] + share * (value - x["level"])).alias("level"),
            (x["error"] + share * (missed - x["error"])).alias("error"),
            (x["months"] + 1).alias("months"),
        )

    return F.aggregate(values, start, step)


def sales_forecast(tx: DataFrame, weight: float = 0.25, width: float = 1.8, tested_months: int = 3) -> DataFrame:
    """Next month's sales of every merchant, and what the same forecast gave for the latest months beside what came.

    A forecast knows only the months before its own.  ``low`` and ``high`` lie ``width`` mean errors around it.
    """
    sales = latest_arrivals(tx, "merchant_id", EVENT_TIME, AMOUNT, STATUS).where(
        status_is(APPROVED) & F.col("merchant_id").isNotNull() & F.col(EVENT_TIME).isNotNull()
    )
    number = F.year(EVENT_TIME) * 12 + F.month(EVENT_TIME) - 1
    monthly = stored(sales.groupBy("merchant_id", number.alias("number")).agg(F.coalesce(F.sum(AMOUNT), F.lit(0)).cast(SUM_TYPE).alias("value")), "monthly-sales")
    latest = monthly.agg(F.max("number")).first()[0] or 0
    histories = monthly.groupBy("merchant_id").agg(F.min("number").alias("first"), F.map_from_entries(F.collect_list(F.struct("number", "value"))).alias("by_month"))
    targets = F.sequence(F.lit(latest - tested_months + 1), F.lit(latest + 1))
    each = histories.select("*", F.explode(targets).alias("target")).where("target > first")
    value = lambda n: F.coalesce(F.try_element_at("by_month", n), F.lit(0).cast(SUM_TYPE))
    past = F.transform(F.sequence("first", F.col("target") - 1), lambda n: value(n).cast("double"))
    found = each.withColumn("s", _smoothed(past, weight))
    level, margin = F.col("s.level"), F.col("s.error") * width
    return found.select(
        "merchant_id",
        F.make_date(F.floor(F.col("target") / 12).cast("int"), F.col("target") % 12 + 1, F.lit(1)).alias("month"),
        level.alias("forecast"),
        # Sales don't fall below nothing, unless the level itself has.
        F.greatest(level - margin, F.least(level, F.lit(0.0))).alias("low"),
        (level + margin).alias("high"),
        F.when(F.col("target") <= latest, value(F.col("target"))).alias("actual_value"),
    )
