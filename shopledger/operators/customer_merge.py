"""Merging duplicate customer records, and moving what belongs to them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.operators.customers import CUSTOMER_COLUMNS, customer_duplicate_clusters

#: Emails that stand for a missing one, and so link nobody.
PLACEHOLDERS = ("@",)
CHILDREN = ("shopper_address", "purchase_order", "shopper_note")
ID_MAP = "customer_map"


def merge_customers(customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(survivors, id map)``: of each group of duplicates the smallest id survives.

    It keeps its values, but a null email or phone is filled from the smallest id of the
    group that has one. ``merged`` counts the rows it stands for. The map has
    ``removed_id, customer_id`` for every row that went.
    """
    groups = customer_duplicate_clusters(customers, placeholders=PLACEHOLDERS).select(
        "customer_id", "cluster_id")
    filled = (customers.join(groups, "customer_id").groupBy("cluster_id")
              .agg(*[F.min_by(c, F.when(F.col(c).isNotNull(), F.col("customer_id")))
                     .alias(f"_{c}") for c in ("email", "phone")], F.count(F.lit(1)).alias("_n"))
              .withColumnRenamed("cluster_id", "customer_id"))
    id_map = groups.where("customer_id != cluster_id").select(
        F.col("customer_id").alias("removed_id"), F.col("cluster_id").alias("customer_id"))
    removed = id_map.select(F.col("removed_id").alias("customer_id"))
    survivors = (customers.join(removed, "customer_id", "left_anti")
                 .join(filled, "customer_id", "left")
                 .withColumns({c: F.coalesce(c, f"_{c}") for c in ("email", "phone")})
                 .select(*CUSTOMER_COLUMNS, F.coalesce("_n", F.lit(1)).alias("merged")))
    return survivors, id_map


def moved(rows: DataFrame, id_map: DataFrame) -> DataFrame:
    """The rows with the id of a removed customer replaced by its survivor's."""
    to = id_map.select(F.col("removed_id").alias("_removed"), F.col("customer_id").alias("_to"))
    return (rows.join(to, rows["customer_id"] == F.col("_removed"), "left")
            .withColumn("customer_id", F.coalesce("_to", "customer_id")).select(*rows.columns))


def write_merged(spark: SparkSession, tables: Mapping[str, DataFrame], out: str) -> DataFrame:
    """Write the merged customers, their addresses, orders and notes as new table versions under
    ``out``, and the id map beside them.

    The map is read back from its file for the other tables, so that Spark can split a
    customer with a large share of the orders. Returns a row per surviving customer
    with the rows that name it now.
    """
    survivors, id_map = merge_customers(tables["shopper"])
    id_map.write.parquet(f"{out}/{ID_MAP}")
    survivors.write.parquet(f"{out}/shopper")
    id_map = spark.read.parquet(f"{out}/{ID_MAP}")
    result = spark.read.parquet(f"{out}/shopper").select("customer_id", "email", "phone", "merged")
    for table, count in zip(CHILDREN, ("addresses", "orders", "notes"), strict=True):
        moved(tables[table], id_map).write.parquet(f"{out}/{table}")
        counts = (spark.read.parquet(f"{out}/{table}").groupBy("customer_id")
                  .agg(F.count(F.lit(1)).alias(count)))
        result = (result.join(counts, "customer_id", "left")
                  .withColumn(count, F.coalesce(count, F.lit(0))))
    return result
