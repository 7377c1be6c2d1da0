"""The transaction feed as a stream, and the folders a streaming job keeps.

The feed is a folder (or file) of Parquet files that grows as data arrives;
the file source picks up new files in arrival order and remembers in its
checkpoint which files were processed, so a restarted query continues
exactly where it stopped.

Sinks written from ``foreachBatch`` put each micro-batch in its own folder
named by the batch id (``merchant_analytics.plans.clean_table.write_batch``)
and overwrite that folder when the batch is replayed after a failure, so
every sink is idempotent and the whole job is exactly-once together with
the checkpoint.  Readers merge the batch folders.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from merchant_analytics.sources.schemas import TRANSACTIONS_FEED

#: Files that one micro-batch takes unless told otherwise, so a backlog is worked off in bounded steps.
FILES_PER_BATCH = 100


def read_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed at ``path`` as a stream: a folder that receives files, or a single file.

    A single file is watched through its folder with a file-name filter,
    because the file source only lists folders.
    """
    reader = spark.readStream.schema(TRANSACTIONS_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    if location.getFileSystem(spark._jsc.hadoopConfiguration()).isFile(location):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything and stop; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
