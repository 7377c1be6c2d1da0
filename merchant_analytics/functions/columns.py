"""Column expressions shared by the reports.

All helpers return built-in Spark expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT = "transaction_amount"
FEE = "fee_amount"
STATUS = "transaction_status"
EVENT_TIME = "transaction_timestamp"

APPROVED = "Approved"
DECLINED = "Declined"
REFUNDED = "Refunded"

SUM_TYPE = "decimal(20,2)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(ts: str | Column = EVENT_TIME) -> Column:
    """First day of the calendar month of a timestamp, as a date.

    Goes through ``date`` so a timestamp without time zone never picks up
    the session zone.
    """
    return F.trunc(col(ts).cast("date"), "month")


def month_start_ts(ts: str | Column = EVENT_TIME) -> Column:
    """Midnight of the first day of the month, as a timestamp without zone."""
    return month_start(ts).cast("timestamp_ntz")


def status_is(*statuses: str) -> Column:
    """Exact, case-sensitive status test; a null status never matches."""
    if len(statuses) == 1:
        return F.col(STATUS) == F.lit(statuses[0])
    return F.col(STATUS).isin(*statuses)


def status_is_not(status: str) -> Column:
    """Rows whose status is not exactly ``status``; a null status passes."""
    return ~F.coalesce(F.col(STATUS) == F.lit(status), F.lit(False))


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` holds; 0 when none does."""
    return F.count_if(cond)


def sum_where(value: str | Column, cond: Column) -> Column:
    """Sum of ``value`` over rows where ``cond`` holds; null when none."""
    return F.sum(F.when(cond, col(value)))


def money_sum(value: str | Column) -> Column:
    """Exact decimal sum with two places."""
    return F.sum(col(value)).cast(SUM_TYPE)


def fraction(numerator: str | Column, denominator: str | Column) -> Column:
    """Unrounded ratio as a double; null when the denominator is 0 or null."""
    den = col(denominator).cast("double")
    return F.when(den != 0, col(numerator).cast("double") / den)


def mean_of(total: str | Column, count: str | Column) -> Column:
    """Mean from an exact total and its non-null count, as a double."""
    return fraction(total, count)


def rounded_ratio(numerator: str | Column, denominator: str | Column, places: int, result_type: str) -> Column:
    """Decimal ratio rounded half away from zero; null on a zero denominator."""
    return F.round(F.try_divide(col(numerator), col(denominator)), places).cast(result_type)


def count_ratio(numerator: str | Column, denominator: str | Column, places: int, result_type: str) -> Column:
    """Exact ratio of two counts, rounded half away from zero."""
    return rounded_ratio(
        col(numerator).cast("decimal(20,0)"), col(denominator).cast("decimal(20,0)"), places, result_type
    )


def percent_change(current: str | Column, previous: str | Column) -> Column:
    """``100 * (current - previous) / previous`` to 2 places; null when previous is 0.

    No absolute value is taken, so a negative base flips the sign.
    """
    change = col(current) - col(previous)
    return F.round(F.try_divide(change * F.lit(100), col(previous)), 2).cast("decimal(38,2)")
