"""A learned decline-probability model, trained on earlier months and scored on later ones.

The model is a hierarchical (empirical-Bayes) rate table: the decline rate
of each payment method x channel cell, shrunk towards the overall rate, and
refined by amount band, shrunk towards its cell.  Training is one grouped
count over the training rows; scoring is an equi-join of each scored row to
the rate table on its cell key.  The table has exactly one row per possible
(method, channel, band) value - 5 x 3 x 43 rows, a fixed bound - so it is
broadcast and the skewed scored rows never move.  Nothing is collected.

Amount bands are powers of two of the amount, so they need no pass over the
data to define.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from merchant_analytics.functions.columns import AMOUNT, DECLINED, EVENT_TIME, status_is
from merchant_analytics.functions.validation import DOMAINS

CELL_COLUMNS = ["payment_method", "transaction_channel"]
CELL = [f"_key_{c}" for c in CELL_COLUMNS]
BAND = "_amount_band"
MAX_BAND = 40


def _features(tx: DataFrame) -> DataFrame:
    """Cell keys with a fixed, small range of values, so the rate table has a proven size bound.

    Text outside the known value lists falls into one ``other`` value and the
    amount band is clamped to -2..40, so the table holds at most 5 x 3 x 43 rows.
    """
    band = F.when(F.col(AMOUNT) > 0, F.floor(F.log2(F.col(AMOUNT).cast("double")))).otherwise(F.lit(-1))
    band = F.least(F.greatest(F.coalesce(band, F.lit(-2)), F.lit(-2)), F.lit(MAX_BAND))
    out = tx
    for c in CELL_COLUMNS:
        known = F.coalesce(F.col(c).isin(*DOMAINS[c]), F.lit(False))
        out = out.withColumn(f"_key_{c}", F.when(known, F.col(c)).otherwise(F.lit("other")))
    return out.withColumn(BAND, band.cast("int")).withColumn(
        "_label", F.coalesce(status_is(DECLINED), F.lit(False)).cast("int")
    )


def _shrunk(declines: Column, rows: Column, prior: Column, strength: float) -> Column:
    return (declines + F.lit(strength) * prior) / (rows + F.lit(strength))


def key_grid(spark) -> DataFrame:
    """Every possible cell key: known values plus ``other`` for each text feature, every band."""
    methods = F.array(*[F.lit(v) for v in DOMAINS["payment_method"] + ["other"]])
    channels = F.array(*[F.lit(v) for v in DOMAINS["transaction_channel"] + ["other"]])
    bands = F.sequence(F.lit(-2), F.lit(MAX_BAND))
    return (
        spark.range(1)
        .select(F.explode(methods).alias(CELL[0]))
        .select("*", F.explode(channels).alias(CELL[1]))
        .select("*", F.explode(bands).alias(BAND))
    )


def train_decline_rates(train: DataFrame, cell_strength: float = 50.0, band_strength: float = 200.0) -> DataFrame:
    """The rate table: one row for every possible (payment method, channel, amount band).

    The training rows are aggregated once into at most one row per key; the
    cell and overall rates are windows over that small table, so the whole
    model costs one pass over the training rows.
    """
    finest = _features(train).groupBy(*CELL, BAND).agg(F.count(F.lit(1)).alias("_n"), F.sum("_label").alias("_d"))
    grid = key_grid(train.sparkSession).join(finest, CELL + [BAND], "left").na.fill(0, ["_n", "_d"])
    by_cell = Window.partitionBy(*CELL)
    everything = Window.partitionBy(F.lit(0))
    with_sums = grid.select(
        *CELL,
        BAND,
        "_n",
        "_d",
        F.sum("_n").over(by_cell).alias("_cn"),
        F.sum("_d").over(by_cell).alias("_cd"),
        F.sum("_n").over(everything).alias("_tn"),
        F.sum("_d").over(everything).alias("_td"),
    )
    p0 = F.when(F.col("_tn") > 0, F.col("_td") / F.col("_tn")).otherwise(F.lit(0.0))
    cell_rate = _shrunk(F.col("_cd"), F.col("_cn"), p0, cell_strength)
    return with_sums.select(*CELL, BAND, _shrunk(F.col("_d"), F.col("_n"), cell_rate, band_strength).alias("_rate"))


def score_declines(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """Attach ``decline_probability`` from the rate table (which covers every key)."""
    feats = _features(rows)
    scored = feats.join(F.broadcast(rates), CELL + [BAND], "left")
    return scored.withColumn("decline_probability", F.col("_rate").cast("double")).drop("_rate", BAND, *CELL)


def decline_model(
    tx: DataFrame, train_months: tuple[int, int] = (1, 9), score_months: tuple[int, int] = (10, 12)
) -> DataFrame:
    """Train on the rows of ``train_months`` and score every row of ``score_months``.

    Returns transaction_id, received_at, is_declined and decline_probability
    for each scored row, repeats kept; rows without a timestamp are left out.
    """
    month = F.month(EVENT_TIME)
    train = tx.where(month.between(*train_months))
    test = tx.where(month.between(*score_months))
    rates = train_decline_rates(train)
    scored = score_declines(test, rates)
    return scored.select(
        "transaction_id",
        "received_at",
        (F.col("_label") == 1).alias("is_declined"),
        "decline_probability",
    )


def area_under_roc(scored: DataFrame, score: str, label: str) -> float:
    """Area under the ROC curve of ``score`` against a boolean ``label`` (an action)."""
    data = scored.select(F.col(score).cast("double").alias("s"), F.col(label).cast("double").alias("l"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="l", metricName="areaUnderROC", numBins=0)
    return evaluator.evaluate(data)
