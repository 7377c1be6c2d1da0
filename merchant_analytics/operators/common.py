"""Small DataFrame building blocks shared by the operators."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchant_analytics.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared one and read it back, so that later steps don't compute it again."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of a global (ungrouped) aggregate to every row.

    ``totals`` must be an aggregate without grouping keys, so it has exactly
    one row.  It becomes an uncorrelated scalar subquery: Spark runs it once
    and inlines its value into the expressions, so no join is planned and
    no row of ``df`` moves.
    """
    packed = totals.select(F.struct(*totals.columns).alias("_totals")).scalar()
    return df.select("*", *[packed.getField(c).alias(c) for c in totals.columns])


def with_reference_flags(rows: DataFrame, references: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Add ``_known_<column>`` (true when the value exists in its parent) for each reference.

    ``references`` holds (column, parent table, parent column).  The lookups
    run on the distinct combinations of the reference columns.  Those with an
    unknown value are written down, so that Spark knows how few they are and
    need not move all rows to join their flags.  They are joined on the whole
    combination, so a merchant with many terminals spreads its rows over many
    join keys instead of one hot merchant key.
    """
    columns = [c for c, _, _ in references]
    combos = rows.select(*columns).distinct()
    for column, parent, parent_column in references:
        known = (
            parent.select(F.col(parent_column).alias(column))
            .where(F.col(column).isNotNull())
            .distinct()
            .withColumn(f"_known_{column}", F.lit(True))
        )
        combos = combos.join(known, column, "left")
    combos = combos.select(
        *[F.col(c).alias(f"_ref_{c}") for c in columns],
        *[F.coalesce(F.col(f"_known_{c}"), F.lit(False)).alias(f"_found_{c}") for c in columns],
    )
    unknown = stored(combos.where(~reduce(and_, [F.col(f"_found_{c}") for c in columns])), "unknown-references")
    on = None
    for c in columns:
        cond = F.col(c).eqNullSafe(F.col(f"_ref_{c}"))
        on = cond if on is None else on & cond
    flags = [F.coalesce(F.col(f"_found_{c}"), F.lit(True)).alias(f"_known_{c}") for c in columns]
    return rows.join(unknown, on, "left").select(*[rows[c] for c in rows.columns], *flags)


def latest_arrivals(tx: DataFrame, *columns: str) -> DataFrame:
    """Every transaction once, with ``columns`` as its last arrival in the feed has them."""
    latest = tx.groupBy("transaction_id").agg(F.max(F.struct("received_at", *columns)).alias("_r"))
    return latest.select("transaction_id", *[F.col(f"_r.{c}").alias(c) for c in columns])
