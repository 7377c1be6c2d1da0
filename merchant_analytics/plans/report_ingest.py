"""Loading the monthly profitability report received from outside.

The whole job runs on Spark: take the distinct report identities, build
their pseudonym mapping, write the mapping to its own location (it reverses
the anonymisation, so it must not sit with the report), read it back, swap
the identities in every report row, clean the money, count and month text,
and append the cleaned rows to the external report table.  A month that
does not parse is detected before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchant_analytics.operators.anonymize import clean_report, normalize_report, pseudonym_mapping, pseudonymize
from merchant_analytics.session import checkpoint_root
from merchant_analytics.sources.files import CSV_OPTIONS, append_parquet, read_parquet_or_empty


class ReportMonthError(ValueError):
    """A report row carries a month that does not parse."""


def check_months(report: DataFrame, month_format: str = "yyyy-MM-dd") -> None:
    parsed = F.try_to_date(F.col("month"), month_format)
    bad = report.where(F.col("month").isNotNull() & parsed.isNull()).select("month").limit(5).collect()
    if bad:
        raise ReportMonthError(f"report months do not parse as {month_format}: {[r['month'] for r in bad]}")


MAPPING_SCHEMA = "mid string, trading_name string, new_mid string, new_name string"


def write_pseudonym_mapping(spark: SparkSession, report: DataFrame, salt: str, mapping_path: str) -> DataFrame:
    """Add the report's new identities to the mapping stored apart from the report; returns the whole mapping.

    Identities already stored keep their pseudonyms.  Rerunning after a stop
    adds nothing twice, because the pairs written by the stopped run are then
    already stored.
    """
    existing = read_parquet_or_empty(spark, mapping_path, MAPPING_SCHEMA)
    # The additions are materialised before they are appended to the folder
    # they were derived from.
    checkpoint_root(spark)
    additions = pseudonym_mapping(report, salt, existing).checkpoint(eager=True)
    additions.write.mode("append").parquet(mapping_path)
    return spark.read.schema(MAPPING_SCHEMA).parquet(mapping_path)


def ingest_external_report(
    spark: SparkSession,
    report: DataFrame,
    salt: str,
    mapping_path: str,
    table_path: str,
    month_format: str = "yyyy-MM-dd",
) -> DataFrame:
    """Pseudonymise, clean and append the report; returns the appended rows."""
    check_months(report, month_format)
    mapping = write_pseudonym_mapping(spark, report, salt, mapping_path)
    cleaned = clean_report(pseudonymize(report, mapping), month_format)
    append_parquet(cleaned, table_path)
    return cleaned


def ingest_report_file(
    spark: SparkSession,
    csv_path: str,
    salt: str,
    mapping_path: str,
    table_path: str,
    month_format: str = "yyyy-MM-dd",
) -> DataFrame:
    """The whole monthly job from the file as received: read the CSV, rename its headers, then ingest.

    Every field is read as text (no type guessing), so leading zeros in ids
    and codes survive.
    """
    raw = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").csv(csv_path)
    return ingest_external_report(spark, normalize_report(raw), salt, mapping_path, table_path, month_format)
