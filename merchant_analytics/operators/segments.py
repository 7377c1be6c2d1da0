"""Merchant segments by how recently, how often and for how much merchants sell."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchant_analytics.functions.columns import AMOUNT, APPROVED, EVENT_TIME, STATUS, SUM_TYPE, status_is
from merchant_analytics.operators.common import latest_arrivals, stored, with_totals

FIGURES = ["days_since_last_sale", "sale_count", "total_value"]


def merchant_segments(tx: DataFrame, segments: int = 5, seed: int = 1) -> DataFrame:
    """Every merchant with a sale, its three figures and its segment; segment 1 sells for the most on average.

    Segments are k-means clusters of the figures' logarithms, each scaled to the same spread.
    """
    sales = latest_arrivals(tx, "merchant_id", EVENT_TIME, AMOUNT, STATUS).where(
        status_is(APPROVED) & F.col("merchant_id").isNotNull() & F.col(EVENT_TIME).isNotNull()
    )
    own = stored(
        sales.groupBy("merchant_id").agg(
            F.max(F.col(EVENT_TIME).cast("date")).alias("last_day"),
            F.count("*").alias("sale_count"),
            F.coalesce(F.sum(AMOUNT), F.lit(0)).cast(SUM_TYPE).alias("total_value"),
        ),
        "merchant-sales",
    )
    dated = with_totals(own, own.agg(F.max("last_day").alias("latest_day")))
    figures = dated.select("merchant_id", F.date_diff("latest_day", "last_day").alias(FIGURES[0]), *FIGURES[1:])
    logs = figures.select("*", *[F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias(f"log_{c}") for c in FIGURES])
    spread = [x for c in FIGURES for x in (F.avg(f"log_{c}").alias(f"mean_{c}"), F.stddev_pop(f"log_{c}").alias(f"sd_{c}"))]
    # Figures that are all alike differ by rounding at most.
    scaled = [F.when(F.col(f"sd_{c}") > 1e-9, (F.col(f"log_{c}") - F.col(f"mean_{c}")) / F.col(f"sd_{c}")).otherwise(0.0) for c in FIGURES]
    points = stored(with_totals(logs, logs.agg(*spread)).select("merchant_id", *FIGURES, F.array(*scaled).alias("point")), "merchant-points")
    if points.isEmpty():
        return points.select("merchant_id", *FIGURES, F.lit(1).alias("segment"))
    if points.select("point").distinct().limit(segments + 1).count() <= segments:
        found = points.withColumn("cluster", F.xxhash64("point"))  # a segment for each
    else:
        vectors = points.withColumn("point", array_to_vector("point"))
        model = KMeans(k=segments, featuresCol="point", predictionCol="cluster", seed=seed, initSteps=5, maxIter=300, tol=1e-7).fit(vectors)
        found = model.transform(vectors)
    ranked = found.groupBy("cluster").agg(F.avg("total_value").alias("mean")).orderBy(F.desc("mean"), "cluster").collect()
    number = F.create_map(*[F.lit(x) for i, r in enumerate(ranked, 1) for x in (r["cluster"], i)])
    return found.select("merchant_id", *FIGURES, number[F.col("cluster")].alias("segment"))
