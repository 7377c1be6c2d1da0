"""Merging the raw transaction feed into the clean table keyed by ``transaction_id``.

The feed repeats rows and sends corrections (same id, later ``received_at``).
The clean table holds, per id, the valid row that arrived last.  Invalid
rows are kept apart in a quarantine with the names of the rules they break.

A merge validates the feed, reduces it to the latest valid arrival per id
and appends that as one new batch of the clean table (see
:mod:`merchant_analytics.plans.clean_table`): only the feed's rows are
written, a stored row is replaced only by a later arrival, and merging the
same feed again changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from merchant_analytics.functions.validation import DOMAINS
from merchant_analytics.operators.common import with_reference_flags
from merchant_analytics.plans.clean_table import (
    BATCH_FIELDS,
    batch_folder,
    changes_dir,
    commits_dir,
    latest_per_id,
    next_upsert_id,
    quarantine_dir,
    read_batches,
    read_clean_table,
    write_batch,
    writer_folder,
)
from merchant_analytics.sources.schemas import CLEAN_TRANSACTION_COLUMNS

#: The batch upsert's name among the clean table's writers.
UPSERT = "upsert"


def rule_checks(merchant_known: Column, terminal_known: Column) -> list[tuple[str, Column]]:
    """(rule name, violation predicate) for a feed row."""
    checks = [(f"not_null:{c}", F.col(c).isNull()) for c in CLEAN_TRANSACTION_COLUMNS]
    for c in ("payment_method", "transaction_channel", "transaction_status"):
        checks.append((f"domain:{c}", F.col(c).isNotNull() & ~F.col(c).isin(*DOMAINS[c])))
    checks.append(("foreign_key:merchant_id", F.col("merchant_id").isNotNull() & ~merchant_known))
    checks.append(("foreign_key:terminal_id", F.col("terminal_id").isNotNull() & ~terminal_known))
    return checks


def split_valid_rows(feed: DataFrame, merchants: DataFrame, terminals: DataFrame) -> DataFrame:
    """The feed's table columns plus ``broken_rules``, the names of the rules each row breaks (empty if none)."""
    rows = with_reference_flags(
        feed.select(*CLEAN_TRANSACTION_COLUMNS),
        [("merchant_id", merchants, "merchant_id"), ("terminal_id", terminals, "terminal_id")],
    )
    checks = rule_checks(F.col("_known_merchant_id"), F.col("_known_terminal_id"))
    broken = F.filter(F.array(*[F.when(pred, F.lit(name)) for name, pred in checks]), lambda x: x.isNotNull())
    return rows.select(*CLEAN_TRANSACTION_COLUMNS, broken.alias("broken_rules"))


def split_valid(feed: DataFrame, merchants: DataFrame, terminals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with a ``broken_rules`` array)."""
    marked = split_valid_rows(feed, merchants, terminals)
    valid = marked.where(F.size("broken_rules") == 0).select(*CLEAN_TRANSACTION_COLUMNS)
    quarantined = marked.where(F.size("broken_rules") > 0)
    return valid, quarantined


@dataclass
class UpsertResult:
    target: DataFrame
    quarantine: DataFrame
    counts: DataFrame


def upsert_transactions(
    spark: SparkSession,
    feed: DataFrame,
    merchants: DataFrame,
    terminals: DataFrame,
    table_dir: str,
    snapshot_path: str | None = None,
) -> UpsertResult:
    """Merge ``feed`` into the clean table in ``table_dir`` (created when missing).

    Returns the table after the merge, this merge's quarantined rows, and the
    counts of inserted, updated and quarantined rows.  Only rows that insert or
    update are stored, and only invalid rows that no earlier merge has
    quarantined, so merging the same feed again changes nothing.
    ``snapshot_path`` names the table's latest compaction, if any, so less
    history is read.
    """
    # Used more than once, so computed once; its size is the feed's, spilling to disk when needed.
    checked = split_valid_rows(feed, merchants, terminals).persist()
    try:
        batch_id = next_upsert_id(spark, table_dir)
        incoming = latest_per_id(checked.where(F.size("broken_rules") == 0).drop("broken_rules"))
        before = read_clean_table(spark, table_dir, snapshot_path, incoming.select("transaction_id")).select(
            "transaction_id", F.col("received_at").alias("_old")
        )
        changed = incoming.join(before, "transaction_id", "left").where(
            F.col("_old").isNull() | (F.col("received_at") > F.col("_old"))
        )
        changes = writer_folder(changes_dir(table_dir), UPSERT)
        # Kept until the end: once the rows are stored, they no longer count as new.
        changed = changed.withColumn("_new", F.col("_old").isNull()).drop("_old").persist()
        counts = changed.agg(F.count_if("_new").alias("inserted"), F.count_if(~F.col("_new")).alias("updated")).first()
        write_batch(changed.select(*CLEAN_TRANSACTION_COLUMNS), changes, batch_id)
        changed.unpersist()

        quarantine = writer_folder(quarantine_dir(table_dir), UPSERT)
        invalid = checked.where(F.size("broken_rules") > 0)
        known = read_batches(spark, quarantine, T.StructType([*invalid.schema.fields, BATCH_FIELDS[1]]))
        known = known.where(F.col("batch_id") < batch_id)
        same = [invalid[c].eqNullSafe(known[c]) for c in invalid.columns]
        write_batch(invalid.join(known, same, "left_anti"), quarantine, batch_id)
    finally:
        checked.unpersist()
    stored_quarantine = spark.read.schema(invalid.schema).parquet(batch_folder(quarantine, batch_id))
    summary = spark.createDataFrame(
        [(int(counts["inserted"]), int(counts["updated"]), stored_quarantine.count())],
        "inserted bigint, updated bigint, quarantined bigint",
    )
    # Last, so that a merge that stopped half-way is done again under the same number.
    write_batch(summary, writer_folder(commits_dir(table_dir), UPSERT), batch_id)
    return UpsertResult(read_clean_table(spark, table_dir, snapshot_path), stored_quarantine, summary)
