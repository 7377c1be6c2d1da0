"""File sources and sinks: Parquet tables addressed by path, and CSV at the edges.

A stored table is a Parquet folder.  A missing folder reads as an empty
table with the declared schema, so the first load into a new table needs no
special case.  CSV is written with a header, quoting only where needed,
inner quotes doubled, nulls as empty unquoted fields and blanks kept, so
reading it back with the same schema yields the same rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
}


# The CSV parser reports an unquoted empty field as its "null value"; with a
# marker that never occurs in data, a quoted empty field ("") stays an empty
# string while an unquoted empty field is null.
READ_NULL_MARKER = "\u0000null\u0000"


def read_parquet_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or an empty table of ``schema`` when nothing is stored yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def append_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append in one Spark job; files become visible together at job commit."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a CSV folder with one header line per file."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder with a header; columns bind by header name, then cast to ``schema``.

    Fields are read as text first, so a file whose columns come in another
    order still lands in the right columns; extra columns are dropped.
    """
    raw = (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("nullValue", READ_NULL_MARKER)
        .csv(path)
    )
    return raw.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def create_tables(spark: SparkSession, root: str, schemas: dict[str, T.StructType]) -> dict[str, str]:
    """Create an empty Parquet table per name under ``root`` unless it already exists.

    Existing tables are left untouched; returns the table paths by name.
    """
    paths = {}
    for name, schema in schemas.items():
        path = f"{root.rstrip('/')}/{name}"
        existing = read_parquet_or_empty(spark, path, schema)
        if not existing.inputFiles():
            spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
        paths[name] = path
    return paths
