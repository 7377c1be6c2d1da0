"""Mix sources to target weights by Poisson replication.

A source that should make up the share w of the mix but holds the amount of
text t has to appear w * total / t times on average.  Each document draws its
number of copies from the Poisson distribution with that mean, by inverting it
at a uniform number hashed from the document and a seed, so a rerun draws the
same.  The copies then go to random places all over the output.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchant_analytics.llm.shared import stored

#: A larger mean is split into equal parts with a draw each: exp(-mean) stays exact and the search short.
LARGEST_MEAN = 32.0


def uniform(*parts: Column) -> Column:
    """A number in [0, 1) from a hash, in steps of 2^-53."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) * F.lit(2.0**-53)


def poisson_count(mean: Column, *key: Column) -> Column:
    """Number of copies of a row: the smallest n whose cumulative Poisson probability exceeds the row's uniform number."""

    def draw(part: Column, own: Column) -> Column:
        u = uniform(*key, part)
        first = F.exp(-own)
        start = F.struct(F.lit(0).alias("n"), first.alias("p"), first.alias("sum"))

        def step(x: Column, k: Column) -> Column:
            p = x["p"] * own / k
            more = F.struct((x["n"] + 1).alias("n"), p.alias("p"), (x["sum"] + p).alias("sum"))
            return F.when(x["sum"] <= u, more).otherwise(x)

        # More copies than this have a chance below 2^-53, the step of the uniform numbers.
        most = F.ceil(own + 14 * F.sqrt(own) + 20).cast("int")
        return F.when(u < first, 0).otherwise(F.aggregate(F.sequence(F.lit(1), most), start, step, lambda x: x["n"]))

    parts = F.ceil(mean / LARGEST_MEAN).cast("int")
    draws = F.transform(F.sequence(F.lit(1), parts), lambda part: draw(part, mean / parts))
    return F.when(mean > 0, F.aggregate(draws, F.lit(0), lambda a, b: a + b)).otherwise(0)


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, flatten: float = 0.5) -> DataFrame:
    """Mean number of copies of each source's documents.

    ``weights`` are the wanted shares of the text; sources without a weight
    are left out of the mix.  Without ``weights``, a source's share is its
    amount of text to the power ``flatten``: 1 leaves the mix as it is, 0 gives
    all sources the same share.  The mix is about as large as the input.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.length(F.coalesce("text", F.lit(""))) + 1).cast("double").alias("size"))
    if weights is None:
        wanted = F.pow("size", F.lit(flatten))
    else:
        known = [F.when(F.col("source") == name, F.lit(float(w))) for name, w in weights.items()]
        wanted = F.coalesce(*known, F.lit(0.0))
    shares = sizes.select("source", "size", wanted.alias("wanted"))
    totals = shares.agg(F.sum("size").alias("all_size"), F.sum("wanted").alias("all_wanted"))
    rate = F.when(F.col("all_wanted") > 0, F.col("wanted") / F.col("all_wanted") * F.col("all_size") / F.col("size"))
    return shares.crossJoin(F.broadcast(totals)).select("source", F.coalesce(rate, F.lit(0.0)).alias("rate"))


def mix(docs: DataFrame, weights: Mapping[str, float] | None = None, flatten: float = 0.5, seed: int = 17) -> DataFrame:
    """Documents repeated to the target weights, in random order, with the columns of ``docs``.

    A null source is a source of its own.  Equal rows draw equal numbers of
    copies.  Rows are ordered by a hash within random parts of the output.
    """
    # As a stored table its size is known, so it is sent to every task if small and joined by a shuffle if not.
    rates = stored(repetition_rates(docs, weights, flatten), "repetition-rates").select(F.col("source").alias("of"), "rate")
    whole = docs.select(F.struct("*").alias("doc"))
    rated = whole.join(rates, F.col("doc.source").eqNullSafe(F.col("of")))
    # With the text, rows without an id draw numbers of their own.
    keyed = rated.withColumn("key", F.xxhash64("doc.doc_id", "doc.text", F.lit(seed)))
    copies = keyed.withColumn("copies", poisson_count(F.col("rate"), F.col("key"))).where("copies > 0")
    each = copies.select("doc", "key", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    placed = each.withColumn("place", F.xxhash64("key", "copy", F.lit("place")))
    return placed.repartition("place").sortWithinPartitions("place").select("doc.*")
