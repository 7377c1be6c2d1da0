"""The payment star schema as tables of a catalog database.

Only rows that meet every constraint are stored: required values, id formats,
text lengths, value lists and parents that are stored themselves.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchant_analytics.functions.validation import (
    DOMAIN_COLUMNS,
    DOMAINS,
    FOREIGN_KEYS,
    ID_COLUMNS,
    MAX_LENGTHS,
    OPTIONAL,
    bad_uuid,
    outside_domain,
    too_long,
)
from merchant_analytics.operators.common import with_reference_flags
from merchant_analytics.plans.clean_table import latest_per_id
from merchant_analytics.sources.schemas import (
    MERCHANT_MONTHLY_PROFITABILITY,
    MERCHANTS,
    PRICE_PROFILES,
    TERMINALS,
    TRANSACTIONS,
)

#: The tables filled from rows, parents first.
TABLES = {"merchants": MERCHANTS, "terminals": TERMINALS, "price_profiles": PRICE_PROFILES, "transactions": TRANSACTIONS}
#: The table left empty for the monthly job to fill.
PROFITABILITY = "merchant_monthly_profitability"


class TableExistsError(RuntimeError):
    """A table to be created is already there."""


def _invalid(table: str) -> Column:
    """Whether a row breaks a rule that needs no other table."""
    required = [c for c in TABLES[table].fieldNames() if c not in OPTIONAL.get(table, [])]
    broken = [F.col(c).isNull() for c in required]
    broken += [bad_uuid(F.col(c)) for c in ID_COLUMNS[table]]
    broken += [outside_domain(F.col(c), DOMAINS[c]) for c in DOMAIN_COLUMNS[table]]
    broken += [too_long(F.col(c), limit) for c, limit in MAX_LENGTHS[table].items()]
    return reduce(or_, broken)


def _marked(table: str, rows: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    """The rows with ``_state``: invalid, orphaned or valid."""
    references = [(c, stored[parent], key) for child, c, parent, key in FOREIGN_KEYS if child == table]
    if not references:
        return rows.withColumn("_state", F.when(_invalid(table), "invalid").otherwise("valid"))
    known = reduce(lambda a, b: a & b, [F.col(f"_known_{c}") for c, _, _ in references])
    state = F.when(_invalid(table), "invalid").when(~known, "orphaned").otherwise("valid")
    return with_reference_flags(rows, references).withColumn("_state", state)


def build_payment_database(
    spark: SparkSession, rows: dict[str, DataFrame], database: str, folder: str, reset: bool = True
) -> DataFrame:
    """Create the tables of ``database`` from the valid ones of ``rows``, with their files in the new ``folder``.

    Of several rows with one transaction_id the last to arrive is stored.
    With ``reset``, tables of the same names are dropped from the catalog
    once the new files are complete; their files stay.  Without it, the job
    fails before it changes anything if one exists.  Returns the rows stored,
    invalid, orphaned and superseded per table.
    """
    full_name = {name: f"`{database}`.`{name}`" for name in [*TABLES, PROFITABILITY]}
    if not reset and (present := [name for name, full in full_name.items() if spark.catalog.tableExists(full)]):
        raise TableExistsError(f"database {database} already has {', '.join(present)}")

    stored: dict[str, DataFrame] = {}
    counts = []
    for name, schema in TABLES.items():
        marked = _marked(name, rows[name], stored)
        per_state = {r["_state"]: r["count"] for r in marked.groupBy("_state").count().collect()}
        valid = marked.where(F.col("_state") == "valid")
        if name == "transactions":
            valid = latest_per_id(valid)
        valid.select(*schema.fieldNames()).write.parquet(f"{folder}/{name}")
        stored[name] = spark.read.schema(schema).parquet(f"{folder}/{name}")
        n = stored[name].count()
        counts.append((name, n, per_state.get("invalid", 0), per_state.get("orphaned", 0), per_state.get("valid", 0) - n))
    spark.createDataFrame([], MERCHANT_MONTHLY_PROFITABILITY).write.parquet(f"{folder}/{PROFITABILITY}")

    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{folder}'")
    for name, schema in [*TABLES.items(), (PROFITABILITY, MERCHANT_MONTHLY_PROFITABILITY)]:
        if reset:
            spark.sql(f"DROP TABLE IF EXISTS {full_name[name]}")
        spark.catalog.createTable(full_name[name], f"{folder}/{name}", "parquet", schema)
    columns = "table_name string, rows_stored bigint, rows_invalid bigint, rows_orphaned bigint, rows_superseded bigint"
    return spark.createDataFrame(counts, columns)
