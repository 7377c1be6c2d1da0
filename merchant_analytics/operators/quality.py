"""Data-quality checks: the table constraints, counted instead of enforced.

Parquet tables do not enforce ``NOT NULL``, keys, references or value lists,
so each rule is counted as data.  A table with references is read once for
its single-column rules and its references together: rows are counted per
combination of the reference columns (partial aggregation absorbs a hot
key), with one ``count_if`` per rule, and those few rows give both the rule
totals and, anti-joined to the parents' keys, the orphan counts.  Key rules
need one grouping per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchant_analytics.functions.validation import (
    DOMAIN_COLUMNS,
    DOMAINS,
    FOREIGN_KEYS,
    ID_COLUMNS,
    MAX_LENGTHS,
    OPTIONAL,
    PRIMARY_KEYS,
    bad_uuid,
    outside_domain,
    too_long,
)
from merchant_analytics.sources.schemas import MERCHANTS, PRICE_PROFILES, TERMINALS, TRANSACTION_COLUMNS

SCHEMA_COLUMNS = {
    "merchants": MERCHANTS.fieldNames(),
    "terminals": TERMINALS.fieldNames(),
    "price_profiles": PRICE_PROFILES.fieldNames(),
    "transactions": TRANSACTION_COLUMNS,
}


def column_rules(table: str) -> list[tuple[str, str, Column]]:
    """(rule, column, violation predicate) for every single-row rule of a table."""
    rules: list[tuple[str, str, Column]] = []
    for c in SCHEMA_COLUMNS[table]:
        if c not in OPTIONAL.get(table, []):
            rules.append(("not_null", c, F.col(c).isNull()))
    for c in ID_COLUMNS[table]:
        rules.append(("uuid", c, bad_uuid(F.col(c))))
    for c in DOMAIN_COLUMNS[table]:
        rules.append(("domain", c, outside_domain(F.col(c), DOMAINS[c])))
    for c, limit in MAX_LENGTHS[table].items():
        rules.append(("max_length", c, too_long(F.col(c), limit)))
    return rules


def _report_rows(counts: DataFrame, table: str, keys: list[tuple[str, str]]) -> DataFrame:
    """Unpivot a one-row aggregate of rule counts into report rows."""
    entries = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(rule).alias("rule"),
            F.lit(column).alias("column_name"),
            F.col(f"`{rule}:{column}`").cast("bigint").alias("violations"),
        )
        for rule, column in keys
    ]
    return counts.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def _rule_rows(df: DataFrame, table: str, rules: list[tuple[str, str, Column]]) -> DataFrame:
    counts = df.agg(*[F.count_if(pred).alias(f"{rule}:{c}") for rule, c, pred in rules])
    return _report_rows(counts, table, [(rule, c) for rule, c, _ in rules])


def column_rule_counts(df: DataFrame, table: str) -> DataFrame:
    """All single-column rules of a table, counted in one pass."""
    return _rule_rows(df, table, column_rules(table))


def duplicate_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Rows beyond the first per non-null key value, as a one-row aggregate."""
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("violations"))


def orphan_rows(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str, counted: DataFrame | None = None
) -> DataFrame:
    """Child rows whose non-null ``column`` has no match in the parent, as a one-row aggregate.

    ``counted`` may hold the child already counted per key combination (a
    ``_n`` column); several reference checks of one table then share a
    single pass over it.
    """
    if counted is None:
        counted = child.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    per_key = counted.where(F.col(column).isNotNull()).groupBy(column).agg(F.sum("_n").alias("_n"))
    parents = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull())
    missing = per_key.join(parents, column, "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("violations"))


def _references_of(table: str) -> list[tuple[str, str, str]]:
    return [(col, parent, pcol) for c, col, parent, pcol in FOREIGN_KEYS if c == table]


def _reference_parts(tables: dict[str, DataFrame], table: str, counted: DataFrame) -> list[DataFrame]:
    parts = []
    for column, parent, parent_column in _references_of(table):
        orphans = orphan_rows(tables[table], column, tables[parent], parent_column, counted)
        parts.append(_labelled(orphans, table, "foreign_key", column))
    return parts


def foreign_key_counts(tables: dict[str, DataFrame]) -> list[DataFrame]:
    """Orphan counts of every reference, one grouped pass per child table."""
    parts = []
    for child in dict.fromkeys(c for c, _, _, _ in FOREIGN_KEYS):
        columns = [col for col, _, _ in _references_of(child)]
        counted = tables[child].groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.extend(_reference_parts(tables, child, counted))
    return parts


def _labelled(one_row: DataFrame, table: str, rule: str, column: str) -> DataFrame:
    return one_row.select(
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        F.lit(column).alias("column_name"),
        F.col("violations").cast("bigint").alias("violations"),
    )


def data_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, rule, column) with its violation count, zeros included.

    ``tables`` maps ``merchants``, ``terminals``, ``price_profiles`` and
    ``transactions`` to their DataFrames.
    """
    parts = []
    for table in ["merchants", "terminals", "price_profiles", "transactions"]:
        df = tables[table]
        rules = column_rules(table)
        columns = [col for col, _, _ in _references_of(table)]
        if columns:
            # One grouped pass per table: rule counts per combination of its
            # reference columns feed both the rule totals and the orphan counts.
            counted = df.groupBy(*columns).agg(
                F.count(F.lit(1)).alias("_n"), *[F.count_if(pred).alias(f"{rule}:{c}") for rule, c, pred in rules]
            )
            totals = counted.agg(
                *[F.coalesce(F.sum(F.col(f"`{rule}:{c}`")), F.lit(0)).alias(f"{rule}:{c}") for rule, c, _ in rules]
            )
            parts.append(_report_rows(totals, table, [(rule, c) for rule, c, _ in rules]))
            parts.extend(_reference_parts(tables, table, counted))
        else:
            parts.append(column_rule_counts(df, table))
        key = PRIMARY_KEYS[table]
        parts.append(_labelled(duplicate_key_rows(df, key), table, "primary_key", key))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null(df: DataFrame, table: str) -> DataFrame:
    """Null counts of every required column of ``table``."""
    return _rule_rows(df, table, [r for r in column_rules(table) if r[0] == "not_null"])


def check_domains(df: DataFrame, table: str) -> DataFrame:
    """Values outside the exact value lists of ``table``'s checked columns."""
    return _rule_rows(df, table, [r for r in column_rules(table) if r[0] == "domain"])


def check_types(df: DataFrame, table: str) -> DataFrame:
    """Malformed ids and over-long text of ``table``."""
    return _rule_rows(df, table, [r for r in column_rules(table) if r[0] in ("uuid", "max_length")])


def check_primary_key(df: DataFrame, table: str, existing: DataFrame | None = None) -> DataFrame:
    """Rows beyond the first per key, in the batch and against already stored rows."""
    key = PRIMARY_KEYS[table]
    rows = df.select(key) if existing is None else df.select(key).unionByName(existing.select(key))
    return _labelled(duplicate_key_rows(rows, key), table, "primary_key", key)


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan counts of the four references between the tables."""
    parts = foreign_key_counts(tables)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
