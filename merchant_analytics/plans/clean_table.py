"""The clean transaction table: an append-only log of merged batches, read as one row per id.

Each merge (a batch upsert or a streaming micro-batch) writes the latest
valid arrival per ``transaction_id`` of its input to its own folder,
``changes/writer=W/batch_id=N``.  Every stream and the batch upsert are
writers of their own, so their numbers never meet.  The table's content is the latest arrival per id
over all folders, so a merge writes only its own rows instead of rewriting
the table, a stored row is only ever replaced by a later arrival, and
writing the same batch again (a rerun, a replay) changes nothing.

A compaction writes the merged table as of a batch to a snapshot folder;
reads given that snapshot combine it with only the newer batch folders,
which the ``batch_id`` partition filter selects without opening the older
ones.  Nothing is ever deleted.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from merchant_analytics.sources.files import read_parquet_or_empty
from merchant_analytics.sources.schemas import CLEAN_TRANSACTION_COLUMNS, TRANSACTIONS_FEED

CLEAN_SCHEMA = T.StructType([TRANSACTIONS_FEED[c] for c in CLEAN_TRANSACTION_COLUMNS])
NON_KEY = [c for c in CLEAN_TRANSACTION_COLUMNS if c not in ("transaction_id", "received_at")]
BATCH_FIELDS = [T.StructField("writer", T.StringType()), T.StructField("batch_id", T.LongType())]
BATCHED_CLEAN = T.StructType(CLEAN_SCHEMA.fields + BATCH_FIELDS)
SNAPSHOT_SCHEMA = T.StructType(
    CLEAN_SCHEMA.fields + [T.StructField("upto_batch", T.MapType(T.StringType(), T.LongType()))]
)
# One row per finished upsert, also when it stored no transaction.
COMMIT_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType()) for c in ("inserted", "updated", "quarantined")] + BATCH_FIELDS
)


def changes_dir(table_dir: str) -> str:
    return os.path.join(table_dir, "changes")


def quarantine_dir(table_dir: str) -> str:
    return os.path.join(table_dir, "quarantine")


def commits_dir(table_dir: str) -> str:
    return os.path.join(table_dir, "commits")


def writer_folder(root: str, writer: str) -> str:
    return os.path.join(root, f"writer={writer}")


def batch_folder(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one batch's rows to its own folder, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All batch folders under ``root``, with their ``batch_id``; empty when there are none."""
    return read_parquet_or_empty(spark, root, schema)


def latest_per_id(rows: DataFrame) -> DataFrame:
    """Per transaction_id, the row with the greatest received_at.

    A ``max`` over a struct led by ``received_at`` is one hash aggregation
    with partial maxima per task, so an id repeated many times costs no more
    than any other.
    """
    latest = rows.groupBy("transaction_id").agg(F.max(F.struct("received_at", *NON_KEY)).alias("_r"))
    unpacked = latest.select("transaction_id", *[F.col(f"_r.{c}").alias(c) for c in CLEAN_TRANSACTION_COLUMNS[1:]])
    return unpacked.select(*CLEAN_TRANSACTION_COLUMNS)


def next_upsert_id(spark: SparkSession, table_dir: str) -> int:
    """The number after the last finished upsert."""
    commits = read_parquet_or_empty(spark, commits_dir(table_dir), COMMIT_SCHEMA)
    last = commits.agg(F.max("batch_id").alias("m")).first()["m"]
    return 0 if last is None else int(last) + 1


def _merged(
    spark: SparkSession,
    table_dir: str,
    snapshot_path: str | None,
    upto: dict[str, int] | None = None,
    ids: DataFrame | None = None,
) -> DataFrame:
    """Latest arrival per id over the snapshot (if any) and the batches after it.

    ``upto`` limits each writer to its batches up to a number; ``ids`` limits
    the rows to those transactions before anything is grouped.
    """
    batches = read_batches(spark, changes_dir(table_dir), BATCHED_CLEAN)
    if upto is not None:
        batches = batches.where(F.col("batch_id") <= _last_of_writer(upto))
    rows = batches
    if snapshot_path is not None:
        snapshot = spark.read.schema(SNAPSHOT_SCHEMA).parquet(snapshot_path)
        done = snapshot.select("upto_batch").first()
        if done is not None:
            batches = batches.where(F.col("batch_id") > _last_of_writer(done["upto_batch"]))
        rows = snapshot.drop("upto_batch").unionByName(batches.drop("writer", "batch_id"))
    # A single batch has every id once already.
    merged = snapshot_path is None and len({os.path.dirname(file) for file in batches.inputFiles()}) <= 1
    rows = rows.select(*CLEAN_TRANSACTION_COLUMNS)
    if ids is not None:
        rows = rows.join(ids, "transaction_id", "left_semi")
    return rows if merged else latest_per_id(rows)


def _last_of_writer(upto: dict[str, int]) -> Column:
    """The number that ``upto`` names for a row's writer, below all for writers it doesn't name."""
    last = F.lit(-1)
    for writer, batch_id in upto.items():
        last = F.when(F.col("writer") == writer, F.lit(batch_id)).otherwise(last)
    return last


def read_clean_table(
    spark: SparkSession, table_dir: str, snapshot_path: str | None = None, ids: DataFrame | None = None
) -> DataFrame:
    """The clean table now: one row per id, its latest valid arrival; only of the ``transaction_id`` in ``ids``, if given."""
    return _merged(spark, table_dir, snapshot_path, ids=ids)


def compact_clean_table(
    spark: SparkSession, table_dir: str, new_snapshot_path: str, snapshot_path: str | None = None
) -> dict[str, int]:
    """Write the clean table as of now to ``new_snapshot_path``; returns the last batch it holds of each writer.

    Pass the previous snapshot to build on it.  Writers may keep adding
    batches meanwhile: those are simply read after the snapshot.
    """
    batches = read_batches(spark, changes_dir(table_dir), BATCHED_CLEAN)
    upto = {r["writer"]: r["last"] for r in batches.groupBy("writer").agg(F.max("batch_id").alias("last")).collect()}
    if not upto:
        raise ValueError("the clean table has no batches to compact")
    covered = F.create_map(*[F.lit(x).cast(kind) for pair in upto.items() for x, kind in zip(pair, ("string", "long"))])
    view = _merged(spark, table_dir, snapshot_path, upto)
    view.withColumn("upto_batch", covered).write.mode("errorifexists").parquet(new_snapshot_path)
    return upto
