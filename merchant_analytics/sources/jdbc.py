"""Appending tables to an external SQL database over JDBC, and reading them back.

Spark's JDBC writer creates a missing table from the DataFrame schema and
inserts in batches of ``batch_size`` rows per statement; each task writes
its own partition over its own connection, so ``num_partitions`` bounds the
number of concurrent connections the database sees.  The JDBC driver jar of
the target database must be on the Spark classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def transfer_to_sql_database(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 5000,
    num_partitions: int = 8,
) -> None:
    """Append ``df`` to ``table`` at ``url``, creating the table when it is missing."""
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .option("numPartitions", str(num_partitions))
        .options(**(properties or {}))
        .mode("append")
        .save()
    )


def read_sql_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    return spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**(properties or {})).load()
