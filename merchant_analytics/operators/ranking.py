"""Distributed competition ranking ("1 plus the rows with a strictly larger value").

A window ordered over the whole table would pull every row into one task.
Instead the rank is built from three bounded pieces:

1. the distinct values with their multiplicity (ties collapse to one row,
   so a value shared by a third of the rows is still a single row);
2. value ranges cut at approximate quantiles of those distinct values; each
   range is ranked by its own window, in parallel, and gets an offset equal
   to the rows in all larger ranges (a table of one row per range, at most
   ``ranges`` rows, which is broadcast);
3. a join of the ranked values back to the rows on the value itself (rows
   with a null value skip the join).

Equal values always fall in the same range, so ties share a rank and leave a
gap, exactly like SQL ``RANK() OVER (ORDER BY value DESC)``.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchant_analytics.session import checkpoint_root


def rank_descending(
    df: DataFrame,
    value: str,
    rank_col: str = "rank",
    nulls: str = "first",
    ranges: int = 256,
) -> DataFrame:
    """Add ``rank_col``: 1 plus the rows whose ``value`` is strictly larger.

    ``nulls="first"``: null values rank ahead of all others (rank 1) and count
    as larger for every non-null row.  ``nulls="none"``: null values get a null
    rank and are ignored by the others.

    ``df`` is checkpointed to the session's checkpoint folder first, so its
    lineage runs once although the quantiles need a pass of their own.
    """
    if nulls not in ("first", "none"):
        raise ValueError("nulls must be 'first' or 'none'")
    checkpoint_root(df.sparkSession)
    rows = df.checkpoint(eager=True)

    counted = rows.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    if nulls == "none":
        counted = counted.where(F.col(value).isNotNull())
    values = counted.withColumn("_v", F.col(value).cast("double"))

    probabilities = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(values.where(F.col("_v").isNotNull()).approxQuantile("_v", probabilities, 1.0 / (4 * ranges))))
    finite = [c for c in cuts if c not in (float("-inf"), float("inf"))] or [0.0]
    splits = [float("-inf")] + finite + [float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="_v", outputCol="_b").transform(values)
    # A null value is its own range above every other, so it ranks first and
    # counts as larger for every non-null value.
    bucketed = bucketed.withColumn("_range", F.coalesce(F.col("_b"), F.lit(float(len(splits)))))

    # Rows in all strictly larger ranges; one row per range, so bounded by ``ranges``.
    range_sizes = bucketed.groupBy("_range").agg(F.sum("_n").alias("_range_n"))
    above = Window.orderBy(F.col("_range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = range_sizes.select("_range", F.coalesce(F.sum("_range_n").over(above), F.lit(0)).alias("_offset"))

    within = (
        Window.partitionBy("_range").orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked_values = bucketed.join(F.broadcast(offsets), "_range").select(
        F.col(value).alias("_value"),
        (F.col("_offset") + F.coalesce(F.sum("_n").over(within), F.lit(0)) + 1).alias("_rank"),
    )
    # Rows with a null value need no lookup (their rank is 1, or null), so the
    # join back never meets the null key, however many rows carry it; a hot
    # non-null value is left to adaptive skew-join splitting.
    present = rows.where(F.col(value).isNotNull())
    joined = present.join(ranked_values, F.col(value) == F.col("_value"), "left")
    ranked = joined.select(*df.columns, F.col("_rank").cast("int").alias(rank_col))
    null_rank = F.lit(1 if nulls == "first" else None).cast("int")
    missing = rows.where(F.col(value).isNull()).select(*df.columns, null_rank.alias(rank_col))
    return ranked.unionByName(missing)


def top_k_sum(df: DataFrame, group: str, value: str, k_cols: list[str], ranges: int = 256) -> DataFrame:
    """Per group, the sum of its ``k`` largest ``value``, for each ``k`` column in ``k_cols``.

    ``df`` has one row per item with ``group``, ``value`` (non-null) and the
    group's ``k`` values.  The k-th largest value is found without ordering a
    whole group in one task: the group's values are cut into ranges at
    approximate quantiles (shared by all ``k``), the range holding the k-th
    largest is found from per-range counts (a table of at most ``ranges``
    rows per group), and only that range is ordered.  The sum is then the
    values strictly above that threshold plus the threshold value for the
    remaining places, which is exact also when values tie.  Returns
    ``group`` and one ``top_<k column>`` sum per ``k`` column.
    """
    probabilities = [i / ranges for i in range(1, ranges)]
    v = F.col(value).cast("double")
    cuts = df.groupBy(group).agg(F.percentile_approx(v, probabilities, 4 * ranges).alias("_cuts"))
    bucketed = df.join(cuts, group).withColumn("_b", F.size(F.filter("_cuts", lambda c: c < v))).drop("_cuts")

    sizes = bucketed.groupBy(group, "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    higher = Window.partitionBy(group).orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_above", F.coalesce(F.sum("_cnt").over(higher), F.lit(0)))
    ks = df.select(group, *k_cols).distinct()
    order = Window.partitionBy(group, "_which").orderBy(F.col(value).desc())

    # One (group, k column) target range each; the rows of those ranges are
    # ordered together, tagged by which k they serve.
    targets = None
    for i, k in enumerate(k_cols):
        target = (
            sizes.join(ks.select(group, F.col(k).alias("_k")), group)
            .where((F.col("_above") < F.col("_k")) & (F.col("_k") <= F.col("_above") + F.col("_cnt")))
            .select(group, "_b", F.lit(i).alias("_which"), (F.col("_k") - F.col("_above")).alias("_place"))
        )
        targets = target if targets is None else targets.unionByName(target)
    thresholds = (
        bucketed.join(targets, [group, "_b"])
        .withColumn("_rn", F.row_number().over(order))
        .where(F.col("_rn") == F.col("_place"))
        .groupBy(group)
        .pivot("_which", list(range(len(k_cols))))
        .agg(F.first(value))
    )
    kth = {k: F.col(f"`{i}`") for i, k in enumerate(k_cols)}
    with_kth = df.join(thresholds, group)
    sums = with_kth.groupBy(group).agg(
        *[F.sum(F.when(F.col(value) > kth[k], F.col(value))).alias(f"_sum_{k}") for k in k_cols],
        *[F.count_if(F.col(value) > kth[k]).alias(f"_cnt_{k}") for k in k_cols],
        *[F.first(kth[k]).alias(f"_kth_{k}") for k in k_cols],
        *[F.first(k).alias(f"_k_{k}") for k in k_cols],
    )
    return sums.select(
        group,
        *[
            (
                F.coalesce(F.col(f"_sum_{k}"), F.lit(0)) + (F.col(f"_k_{k}") - F.col(f"_cnt_{k}")) * F.col(f"_kth_{k}")
            ).alias(f"top_{k}")
            for k in k_cols
        ],
    )
