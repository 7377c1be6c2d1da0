"""A learned probability that a merchant is about to stop transacting.

Time is cut into periods of three months.  What merchants did in one period
is used to tell whether they had any sale in the next; the model learns that
from earlier pairs of periods and is applied to the last pair in the data.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchant_analytics.functions.columns import APPROVED, EVENT_TIME, STATUS, month_start, status_is
from merchant_analytics.operators.common import latest_arrivals
from merchant_analytics.session import checkpoint_root

PERIOD = 3
#: Earlier pairs of periods to learn from, each ending a month before the next.
LEARNED_PAIRS = 4
FEATURES = ["first_month", "second_month", "third_month", "idle_days", "missed_sales"]


def _examples(monthly: DataFrame, ends: list[int]) -> DataFrame:
    """Per merchant and pair of periods: activity in its first period and whether the second had no sale.

    ``monthly`` numbers months backwards in ``age``, 0 being the latest;
    ``ends`` are the ages of the pairs' last months.
    """
    paired = monthly.select("*", F.explode(F.array(*[F.lit(e) for e in ends])).alias("end"))
    place = F.col("age") - F.col("end")
    base = place.between(PERIOD, 2 * PERIOD - 1)
    sales_in = lambda k: F.coalesce(F.sum(F.when(place == k, F.col("sales"))), F.lit(0))
    grouped = (
        paired.where(place.between(0, 2 * PERIOD - 1))
        .groupBy("merchant_id", "end")
        .agg(
            *[sales_in(2 * PERIOD - 1 - k).alias(f"_sales_{k}") for k in range(PERIOD)],
            F.min(F.when(base, F.col("idle") + 31 * (place - PERIOD))).alias("idle"),
            (F.count_if(place < PERIOD) == 0).alias("churned"),
        )
    )
    counts = [F.col(f"_sales_{k}") for k in range(PERIOD)]
    sales = counts[0] + counts[1] + counts[2]
    return grouped.where(sales > 0).select(
        "merchant_id",
        "end",
        "churned",
        sales.alias("sales"),
        *[F.log1p(c).alias(name) for c, name in zip(counts, FEATURES)],
        F.log1p("idle").alias("idle_days"),
        # Sales that the merchant's usual pace would have brought since its last one.
        F.log1p(F.col("idle") * sales / 92).alias("missed_sales"),
    )


def churn_risk(tx: DataFrame) -> DataFrame:
    """Merchants active in the period before last: whether they had no sale in the last one, and the probability foretold.

    The model sees only sales from before the last period.  Where these do not
    hold both merchants that stopped and merchants that went on, there is
    nothing to learn, and fewer sales mean a higher probability.
    """
    spark = tx.sparkSession
    checkpoint_root(spark)
    sales = latest_arrivals(tx, "merchant_id", EVENT_TIME, STATUS).where(
        status_is(APPROVED) & F.col("merchant_id").isNotNull() & F.col(EVENT_TIME).isNotNull()
    )
    last_sale = F.max(F.col(EVENT_TIME).cast("date"))
    monthly = (
        sales.groupBy("merchant_id", month_start().alias("month"))
        .agg(F.count(F.lit(1)).alias("sales"), F.datediff(F.last_day("month"), last_sale).alias("idle"))
        .checkpoint()
    )
    span = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last")).first()
    aged = monthly.withColumn("age", F.months_between(F.lit(span["last"]).cast("date"), "month").cast("int"))
    judged = _examples(aged, [0])
    oldest = 0 if span["last"] is None else 12 * (span["last"].year - span["first"].year) + span["last"].month - span["first"].month
    ends = [e for e in range(PERIOD, PERIOD + LEARNED_PAIRS) if e + 2 * PERIOD - 1 <= oldest]
    known = _examples(aged, ends).withColumn("label", F.col("churned").cast("double")) if ends else None
    if known is None or known.select("label").distinct().count() < 2:
        return judged.select("merchant_id", "churned", (1 / (1 + F.col("sales"))).alias("churn_probability"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(regParam=0.001).fit(vectors.transform(known))
    scored = model.transform(vectors.transform(judged))
    return scored.select("merchant_id", "churned", vector_to_array("probability")[1].alias("churn_probability"))
