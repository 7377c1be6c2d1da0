"""Validated, all-or-nothing batch loads into the stored tables.

A load conforms the incoming batch to the table schema by column name,
flags every rule violation per row, and appends the whole batch in a single
Spark write only when no row violates any rule.  The counts before and after
are read from the stored table, so the report shows what really landed.

Per-row rule flags are built from joins and aggregations only:

* required, type, value-list and length rules are column expressions; text
  that is no value of its column's type counts as a violation like any other;
* the key rule groups the batch by key (partial aggregation absorbs a hot
  key), looks its keys up among the stored keys with a semi-join, and joins
  the per-key first-row tag and "already stored" flag back to the rows;
* reference rules look up the distinct combinations of the reference
  columns in the parents and join the flags back on the combination.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from merchant_analytics.functions.validation import DOMAINS, bad_uuid, not_of_type, outside_domain, too_long
from merchant_analytics.operators.common import with_reference_flags
from merchant_analytics.plans.exports import write_staged_transactions
from merchant_analytics.sources.files import append_parquet, read_parquet_or_empty
from merchant_analytics.sources.schemas import MERCHANTS, REFUND_NOTICES, TERMINALS, TRANSACTIONS
from merchant_analytics.session import checkpoint_root

SUMMARY_SCHEMA = (
    "rows_before bigint, rows_received bigint, rows_violating bigint, rows_loaded bigint, rows_after bigint"
)


@dataclass
class TableSpec:
    """What a load checks for one table."""

    schema: T.StructType
    key: str
    required: list[str]
    uuid_columns: list[str]
    domains: list[str]
    max_lengths: dict[str, int]
    # (column, parent table name, parent column); parents are passed to the load.
    references: list[tuple[str, str, str]]
    defaults: dict[str, str]


MERCHANT_SPEC = TableSpec(
    schema=MERCHANTS,
    key="merchant_id",
    required=["merchant_id", "merchant_name", "pricing_model", "merchant_tier", "start_date", "status"],
    uuid_columns=["merchant_id"],
    domains=["pricing_model", "merchant_tier"],
    max_lengths={"merchant_name": 150, "industry": 100, "city": 100, "state": 10, "status": 20},
    references=[],
    defaults={"status": "Active"},
)

TERMINAL_SPEC = TableSpec(
    schema=TERMINALS,
    key="terminal_id",
    required=["terminal_id", "merchant_id", "terminal_type", "activation_date"],
    uuid_columns=["terminal_id", "merchant_id"],
    domains=["terminal_type"],
    max_lengths={},
    references=[("merchant_id", "merchants", "merchant_id")],
    defaults={},
)

TRANSACTION_SPEC = TableSpec(
    schema=TRANSACTIONS,
    key="transaction_id",
    required=TRANSACTIONS.fieldNames(),
    uuid_columns=["transaction_id"],
    domains=["payment_method", "transaction_channel", "transaction_status"],
    max_lengths={},
    references=[("merchant_id", "merchants", "merchant_id"), ("terminal_id", "terminals", "terminal_id")],
    defaults={},
)

REFUND_NOTICE_SPEC = TableSpec(
    schema=REFUND_NOTICES,
    key="refund_transaction_id",
    required=["refund_transaction_id", "refund_date", "refund_amount"],
    uuid_columns=["refund_transaction_id", "original_transaction_id"],
    domains=[],
    max_lengths={},
    references=[
        ("refund_transaction_id", "transactions", "transaction_id"),
        ("original_transaction_id", "transactions", "transaction_id"),
    ],
    defaults={},
)

#: Prefix of the columns that mark text which is no value of a column's type.
MALFORMED = "_malformed_"


def conform_to_schema(batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the schema's columns by name and cast them; extra columns are dropped.

    A column absent from the batch takes its default (e.g. ``status`` is
    ``Active``) or null; an explicit null in a present column stays null.
    Text that is no value of its column's type becomes null, and a boolean
    column ``_malformed_<column>`` beside it says so.
    """
    given = {f.name: f.dataType for f in batch.schema.fields}
    cols, malformed = [], []
    for f in spec.schema.fields:
        if isinstance(given.get(f.name), T.StringType) and not isinstance(f.dataType, T.StringType):
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
            malformed.append(not_of_type(F.col(f.name), f.dataType).alias(MALFORMED + f.name))
        elif f.name in given:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            default = spec.defaults.get(f.name)
            cols.append(F.lit(default).cast(f.dataType).alias(f.name))
    return batch.select(*cols, *malformed)


def flag_violations(
    batch: DataFrame, spec: TableSpec, stored: DataFrame, parents: dict[str, DataFrame]
) -> tuple[DataFrame, list[str]]:
    """The conformed batch with one boolean column per rule, and the list of those rule columns."""
    malformed = {c.removeprefix(MALFORMED): F.col(c) for c in batch.columns if c.startswith(MALFORMED)}
    flags: dict[str, Column] = {}
    for c in spec.required:
        flags[f"not_null:{c}"] = F.col(c).isNull() & ~malformed.get(c, F.lit(False))
    for c in spec.uuid_columns:
        flags[f"type:{c}"] = bad_uuid(F.col(c))
    for c, wrong in malformed.items():
        flags[f"type:{c}"] = wrong
    for c in spec.domains:
        flags[f"domain:{c}"] = outside_domain(F.col(c), DOMAINS[c])
    for c, limit in spec.max_lengths.items():
        flags[f"max_length:{c}"] = too_long(F.col(c), limit)

    key = spec.key
    # Row numbers are written down before they are used twice: computed again,
    # rows out of a shuffle could come in another order and get other numbers.
    checkpoint_root(batch.sparkSession)
    tagged = batch.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    # Per batch key: its first row, and whether it is already stored.  Only
    # stored keys that occur in the batch are looked up (a semi-join, which
    # Spark can broadcast or pre-filter), so a large stored table is not
    # regrouped for every load.
    first = tagged.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("_row").alias("_first_row"))
    stored_hits = (
        stored.select(key).join(first.select(key), key, "left_semi").distinct().withColumn("_stored", F.lit(True))
    )
    per_key = first.join(stored_hits, key, "left")
    keyed = tagged.join(per_key, key, "left")
    flags[f"primary_key:{key}"] = F.col(key).isNotNull() & (
        F.coalesce(F.col("_stored"), F.lit(False)) | (F.col("_row") != F.col("_first_row"))
    )

    if spec.references:
        keyed = with_reference_flags(keyed, [(c, parents[parent], key_of) for c, parent, key_of in spec.references])
    for column, _, _ in spec.references:
        flags[f"foreign_key:{column}"] = F.col(column).isNotNull() & ~F.col(f"_known_{column}")

    names = list(flags)
    flagged = keyed.select(*spec.schema.fieldNames(), *[flags[n].alias(n) for n in names])
    return flagged, names


@dataclass
class LoadResult:
    summary: DataFrame
    rule_counts: DataFrame


def load_batch(
    spark: SparkSession,
    batch: DataFrame,
    spec: TableSpec,
    table_path: str,
    parents: dict[str, DataFrame] | None = None,
) -> LoadResult:
    """Validate ``batch`` and append it to the table at ``table_path`` only if every row passes."""
    parents = parents or {}
    conformed = conform_to_schema(batch, spec)
    stored = read_parquet_or_empty(spark, table_path, spec.schema)
    rows_before = stored.count()
    flagged, rules = flag_violations(conformed, spec, stored, parents)
    any_rule = F.greatest(*[F.col(f"`{r}`") for r in rules])
    totals = flagged.agg(
        F.count(F.lit(1)).alias("rows_received"),
        F.count_if(any_rule).alias("rows_violating"),
        *[F.count_if(F.col(f"`{r}`")).alias(r) for r in rules],
    ).first()
    received, violating = totals["rows_received"], totals["rows_violating"]
    loaded = 0
    if violating == 0 and received > 0:
        append_parquet(conformed.select(*spec.schema.fieldNames()), table_path)
        loaded = received
    rows_after = read_parquet_or_empty(spark, table_path, spec.schema).count()
    summary = spark.createDataFrame(
        [(rows_before, received, violating, loaded, rows_after)], SUMMARY_SCHEMA
    )
    rule_counts = spark.createDataFrame(
        [(r.split(":")[0], r.split(":")[1], int(totals[r])) for r in rules],
        "rule string, column_name string, violations bigint",
    )
    return LoadResult(summary, rule_counts)


def load_merchants(spark: SparkSession, batch: DataFrame, table_path: str) -> LoadResult:
    return load_batch(spark, batch, MERCHANT_SPEC, table_path)


def load_terminals(spark: SparkSession, batch: DataFrame, table_path: str, merchants: DataFrame) -> LoadResult:
    return load_batch(spark, batch, TERMINAL_SPEC, table_path, {"merchants": merchants})


def load_transactions(
    spark: SparkSession, batch: DataFrame, table_path: str, merchants: DataFrame, terminals: DataFrame
) -> LoadResult:
    """Load the staged feed; its staging-only ``pricing_model`` and ``received_at`` are dropped."""
    return load_batch(
        spark, batch, TRANSACTION_SPEC, table_path, {"merchants": merchants, "terminals": terminals}
    )


def load_refund_notices(spark: SparkSession, batch: DataFrame, table_path: str, transactions: DataFrame) -> LoadResult:
    """Load refund notices, received as text, into a table with real dates and amounts."""
    return load_batch(spark, batch, REFUND_NOTICE_SPEC, table_path, {"transactions": transactions})


def stage_and_load_transactions(
    spark: SparkSession,
    raw_feed: DataFrame,
    terminals: DataFrame,
    merchants: DataFrame,
    staged_csv_path: str,
    table_path: str,
) -> LoadResult:
    """The feed's whole way in: resolve owners and price fees, publish the staged CSV, then load it.

    The load reads the published file back, so what lands in the table is
    exactly what was published.
    """
    staged = write_staged_transactions(spark, raw_feed, terminals, merchants, staged_csv_path)
    return load_transactions(spark, staged, table_path, merchants, terminals)
