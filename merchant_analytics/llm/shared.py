"""Helpers of this subpackage: stored intermediate tables, running offsets and hold-out folds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchant_analytics.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a table in the shared folder and read it back.

    Later steps read the files instead of computing the rows again, also
    after an executor is lost.  The folder is new for every call and belongs
    to the result; it can go once the result has been saved.
    """
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_text(name: str) -> Column:
    """An integer id as text, for the way through pandas, where a null would turn its neighbours into floats."""
    return F.col(name).cast("long").cast("string").alias(name)


def id_number(df: DataFrame, name: str = "doc_id") -> DataFrame:
    """The ids as integers again."""
    return df.withColumn(name, F.col(name).cast("long"))


def fold(key: Column, folds: int) -> Column:
    """Fold of a row from the CRC-32 of its key as text; null keys are in no fold."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def with_part_start(df: DataFrame, part: str, total: str, start: str) -> DataFrame:
    """Add the sum of ``total`` over all smaller values of ``part``.

    ``part`` numbers the tasks that wrote the rows.  There is one total per
    task, which Spark's driver tracks anyway, so the small table of totals is
    summed in one place and sent to every task.
    """
    from pyspark.sql import Window

    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        df.groupBy(part)
        .agg(F.sum(total).alias("part_total"))
        .select(part, F.coalesce(F.sum("part_total").over(before), F.lit(0)).alias(start))
    )
    return df.join(F.broadcast(totals), part)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def run_hashes(words: Column, length: int) -> Column:
    """Hash of every run of ``length`` words, a power of two, in a list of words.

    Hashes of neighbouring runs are joined to those of runs twice as long, so
    the work for a word grows with the logarithm of the length.
    """

    def doubled(hashes: Column, step: int) -> Column:
        if step == length:
            return hashes
        longer = lambda h: F.zip_with(h, F.slice(h, step + 1, F.size(h)), lambda a, b: F.xxhash64(a, b))
        return doubled(let(hashes, longer), 2 * step)

    return F.slice(doubled(F.transform(words, lambda w: F.xxhash64(w)), 1), 1, F.greatest(F.size(words) - length + 1, F.lit(0)))


def table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """Columns of one Parquet table of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet").select(*columns)
