"""Stream sources and an idempotent upsert sink for Structured Streaming jobs.

Plain Parquet cannot update rows in place, so keyed results of a stream are kept
as an upsert log: every micro-batch writes its changed rows into its own
``batch_id=<n>`` folder (overwriting only that folder, so a batch replayed after
a restart replaces its earlier attempt instead of adding to it), and the current
table is the latest row per key. The checkpoint keeps source progress and
operator state, so a restarted query resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.schema import spec
from shopledger.sources.files import path_exists

BATCH = "batch_id"


def table_stream(spark: SparkSession, source: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of ``table`` under ``source`` (a folder of arriving files,
    or a glob) under the table's declared schema."""
    reader = spark.readStream.schema(spec(table).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def table_file_glob(location: str, table: str) -> str:
    """A stream source path for a table stored as ``<location>/<table>.parquet``,
    whether that is one file or a folder of part files."""
    return f"{location.rstrip('/')}/{table}.parquet*"


def write_upserts(batch: DataFrame, batch_id: int, path: str) -> None:
    """Store one micro-batch of changed rows under its own batch folder; a batch
    without rows writes nothing."""
    batch = batch.persist()  # else looking for rows would work them out once more
    try:
        if not batch.isEmpty():
            (batch.withColumn(BATCH, F.lit(batch_id).cast("long"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(BATCH).parquet(path))
    finally:
        batch.unpersist()


def read_latest(spark: SparkSession, path: str, keys: list[str],
                before: int | None = None) -> DataFrame | None:
    """The current table of an upsert log, or what it was ``before`` a batch: one that runs again
    after a crash must not see what its first attempt wrote."""
    if not path_exists(spark, path):
        return None
    log = spark.read.parquet(path)
    return latest_rows(log if before is None else log.where(F.col(BATCH) < before), keys)


def latest_rows(log: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the highest batch per key."""
    values = [c for c in log.columns if c not in keys and c != BATCH]
    return (log.groupBy(*keys)
            .agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
            .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]))


def run_to_end(query) -> None:
    """Wait for a query started with ``availableNow`` and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
