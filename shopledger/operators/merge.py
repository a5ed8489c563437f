"""Upserting a fresh table into a stored one by key, without rewriting what is stored.

Plain Parquet has no row-level update. A stored table that receives upserts is therefore
kept as one folder per merge, each with only the rows that this merge inserted or
updated, and the newest row of a key is the one that counts. A small merge writes a small
folder and leaves every file as it was. Writing what :func:`read_keyed` returns to a new
path joins the folders into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.session import run_dir
from shopledger.sources.files import path_exists
from shopledger.streaming.sinks import BATCH, latest_rows, write_upserts

ACTIONS = ("inserted", "updated", "unchanged")


def _keys(key: str | list[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def read_keyed(spark: SparkSession, path: str, key: str | list[str]) -> DataFrame:
    """The current rows of a stored table, one per key."""
    return latest_rows(spark.read.parquet(path), _keys(key))


def classify_changes(stored: DataFrame, fresh: DataFrame, key: str | list[str]) -> DataFrame:
    """Each fresh row with ``_action``: 'inserted' (new key), 'updated' (some value
    differs; NULL equals NULL) or 'unchanged'."""
    keys = _keys(key)
    cols = [c for c in fresh.columns if c not in keys]
    old = stored.select(*keys, F.lit(True).alias("_stored"),
                        *[F.col(c).alias(f"_old_{c}") for c in cols])
    same = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    joined = fresh.join(old, keys, "left")
    action = (F.when(F.col("_stored").isNull(), "inserted")
              .when(same, "unchanged").otherwise("updated"))
    return joined.select(*fresh.columns, action.alias("_action"))


def merge_into(spark: SparkSession, path: str, fresh: DataFrame, key: str | list[str]
               ) -> DataFrame:
    """Upsert ``fresh`` into the table at ``path`` by ``key``, creating it when missing; nothing
    is deleted. Returns ``action, rows`` for inserted, updated and unchanged (0s
    included). Merging the same rows again writes nothing."""
    if path_exists(spark, path):
        judged = classify_changes(read_keyed(spark, path, key), fresh, key)
        number = spark.read.parquet(path).agg(F.max(BATCH)).first()[0] + 1
    else:
        judged, number = fresh.withColumn("_action", F.lit("inserted")), 0
    # Judged once: the counts and the rows to write come from the same stored rows.
    staging = run_dir(spark, "merge")
    judged.write.parquet(staging)
    judged = spark.read.parquet(staging)
    write_upserts(judged.where(F.col("_action") != "unchanged").drop("_action"), number, path)
    actions = spark.createDataFrame([(a,) for a in ACTIONS], "action string")
    counts = judged.groupBy("_action").agg(F.count(F.lit(1)).alias("n"))
    return (actions.join(counts, actions["action"] == counts["_action"], "left")
            .select("action", F.coalesce("n", F.lit(0)).cast("bigint").alias("rows")))
