"""Months in which a merchant's level of sales changed for good."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchant_analytics.functions.columns import AMOUNT, APPROVED, EVENT_TIME, STATUS, month_start, status_is
from merchant_analytics.llm.shared import let
from merchant_analytics.operators.common import latest_arrivals

#: Squared errors this small against the squared values are rounding, not change.
ROUNDING = 1e-18


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _mean(values: Column) -> Column:
    return _sum(values) / F.size(values)


def _best_cut(part: Column, least: int, most_error: float) -> Column:
    """How many values lie before the best cut of a stretch; null if it is no shift."""
    n = F.size(part)

    def judge(centred: Column) -> Column:
        # Sums of the first 0, 1, 2 ... values and of their squares.
        add = lambda done, v: F.concat(done, F.array(F.struct((F.element_at(done, -1)["one"] + v).alias("one"), (F.element_at(done, -1)["two"] + v * v).alias("two"))))
        running = F.aggregate(centred, F.array(F.struct(F.lit(0.0).alias("one"), F.lit(0.0).alias("two"))), add)
        along_line = _sum(F.transform(centred, lambda v, i: v * (i - (n - 1) / 2)))
        return let(F.struct(running.alias("sums"), along_line.alias("line"), (ROUNDING * _sum(F.transform(part, lambda v: v * v))).alias("noise")), choose)

    def choose(of: Column) -> Column:
        whole = F.element_at(of["sums"], -1)
        error = lambda k: whole["two"] - of["sums"][k]["one"] ** 2 / k - (whole["one"] - of["sums"][k]["one"]) ** 2 / (n - k)
        around_line = whole["two"] - of["line"] ** 2 * 12 / (n * (n * n - 1))

        def first_of_least(errors: Column) -> Column:
            # Equal errors can differ in their last digits; the earliest of them counts.
            near = F.array_min(errors) * (1 + 1e-9) + of["noise"]
            return let(F.array_position(F.transform(errors, lambda e: e <= near), True).cast("int"), lambda at: counts(errors[at - 1], at))

        def counts(least_error: Column, at: Column) -> Column:
            shift = (whole["two"] > of["noise"]) & (least_error <= most_error * whole["two"]) & (least_error < around_line - of["noise"])
            return F.when(shift, at + least - 1)

        return let(F.transform(F.sequence(F.lit(least), n - least), error), first_of_least)

    centred = let(_mean(part), lambda mean: F.transform(part, lambda v: v - mean))
    return F.when(n >= 2 * least, let(centred, judge))


def find_shifts(values: Column, least: int = 3, most_error: float = 0.3) -> Column:
    """Places where the mean of a list changes, with the means of the parts before and after.

    A stretch is cut where two means fit it best.  The cut counts if it leaves at most
    ``most_error`` of the squared error around one mean and fits better than a straight line.  Both parts
    are then searched alike.
    """
    stretch = lambda start, part: F.struct(start.alias("start"), part.alias("part"))

    def search(state: Column, _: Column) -> Column:
        now = F.element_at(state["waiting"], -1)
        rest = F.slice(state["waiting"], 1, F.size(state["waiting"]) - 1)

        def divide(cut: Column) -> Column:
            before, after = F.slice(now["part"], 1, cut), F.slice(now["part"], cut + 1, F.size(now["part"]))
            shift = F.struct((now["start"] + cut).alias("cut"), _mean(before).alias("before"), _mean(after).alias("after"))
            parts = F.array(stretch(now["start"], before), stretch(now["start"] + cut, after))
            divided = F.struct(F.concat(rest, parts).alias("waiting"), F.concat(state["found"], F.array(shift)).alias("found"))
            return F.when(cut.isNull(), F.struct(rest.alias("waiting"), state["found"].alias("found"))).otherwise(divided)

        return F.when(F.size(state["waiting"]) == 0, state).otherwise(let(_best_cut(now["part"], least, most_error), divide))

    none = F.array().cast("array<struct<cut: int, before: double, after: double>>")
    begin = F.struct(F.array(stretch(F.lit(0), values)).alias("waiting"), none.alias("found"))
    # Parts have ``least`` values or more, so there are fewer stretches than this.
    most = F.floor(2 * F.size(values) / least).cast("int") + 1
    return F.aggregate(F.sequence(F.lit(1), most), begin, search, lambda state: state["found"])


def sales_level_shifts(tx: DataFrame, least_months: int = 3, most_error: float = 0.3) -> DataFrame:
    """Every lasting change of a merchant's share of all sales, by the first month of the new level.

    Shares take out what all merchants have in common, such as a December peak.  Sales count once, by their last
    arrival; months without a sale between a merchant's first and last are zero.
    """
    sales = latest_arrivals(tx, "merchant_id", EVENT_TIME, AMOUNT, STATUS).where(
        status_is(APPROVED) & F.col("merchant_id").isNotNull() & F.col(EVENT_TIME).isNotNull()
    )
    monthly = sales.groupBy("merchant_id", month_start().alias("month")).agg(F.coalesce(F.sum(AMOUNT), F.lit(0)).alias("value"))
    # One row per calendar month, however many merchants there are.
    totals = monthly.groupBy("month").agg(F.sum("value").alias("total"))
    share = F.when(F.col("total") > 0, F.col("value").cast("double") / F.col("total").cast("double")).otherwise(0.0)
    number = F.year("month") * 12 + F.month("month") - 1
    shares = monthly.join(F.broadcast(totals), "month").select("merchant_id", F.struct(number.alias("number"), share.alias("share")).alias("m"))
    histories = shares.groupBy("merchant_id").agg(F.map_from_entries(F.collect_list("m")).alias("months"), F.min("m.number").alias("first"), F.max("m.number").alias("last"))
    values = F.transform(F.sequence("first", "last"), lambda m: F.coalesce(F.try_element_at("months", m), F.lit(0.0)))
    searched = histories.select("merchant_id", "first", values.alias("values")).select("merchant_id", "first", F.inline(find_shifts(F.col("values"), least_months, most_error)))
    shifts = searched.select("merchant_id", (F.col("first") + F.col("cut")).alias("number"), F.col("before").alias("share_before"), F.col("after").alias("share_after"))
    month = F.make_date(F.floor(F.col("number") / 12).cast("int"), F.col("number") % 12 + 1, F.lit(1))
    return shifts.select("merchant_id", month.alias("month"), "share_before", "share_after")
