"""The sales warehouse: order lines as facts by month, with their dimension tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopledger.functions.dates import month_of
from shopledger.operators.customers import customer_history_scd2
from shopledger.operators.lines import line_amounts

FACT_COLUMNS = ["order_item_id", "order_id", "order_day", "customer_id", "customer_version",
                "employee_id", "product_id", "quantity", "net"]
VERSIONS_AT_ONCE = 4096


def version_ranges(history: DataFrame, at_once: int = VERSIONS_AT_ONCE) -> DataFrame:
    """``customer_id, version, since, until``: when each version is the highest one in force.

    A version holds from its ``valid_from`` until any later one begins, and the first also
    holds for all time before; so each moment has exactly one version. A customer's
    versions are taken in blocks, since one may have a large share of all changes.
    """
    block = ["customer_id", "block"]
    versions = history.select("customer_id", "version", "valid_from",
                              F.floor(F.col("version") / F.lit(at_once)).alias("block"))
    after = F.min("valid_from").over(Window.partitionBy(*block).orderBy("version")
                                     .rowsBetween(1, Window.unboundedFollowing))
    firsts = versions.groupBy(*block).agg(F.min("valid_from").alias("first"))
    later = firsts.select(*block, F.min("first").over(
        Window.partitionBy("customer_id").orderBy("block")
        .rowsBetween(1, Window.unboundedFollowing)).alias("in_later"))
    return (versions.withColumn("after", after).join(later, block)
            .select("customer_id", "version",
                    F.when(F.col("version") > 1, F.col("valid_from")).alias("since"),
                    F.least("after", "in_later").alias("until")))


def sales_facts(orders: DataFrame, lines: DataFrame, ranges: DataFrame) -> DataFrame:
    """One row per distinct line of a known order, with the version of its customer that was in
    force when it was ordered (null for an unknown customer)."""
    r = ranges.select(F.col("customer_id").alias("_known"), "version", "since", "until")
    at = F.col("order_date")
    valid = ((F.col("customer_id") == F.col("_known"))
             & (F.col("since").isNull() | (F.col("since") <= at))
             & (F.col("until").isNull() | (at < F.col("until"))))
    versioned = orders.join(r, valid, "left").select(
        "order_id", F.to_date("order_date").alias("order_day"), "customer_id",
        F.col("version").alias("customer_version"), "employee_id")
    return line_amounts(lines).join(versioned, "order_id").select(*FACT_COLUMNS)


def build_sales_mart(spark: SparkSession, tables: Mapping[str, DataFrame], out: str) -> DataFrame:
    """Write customer versions, products and staff as ``<out>/dim_*`` and the lines as
    ``<out>/fact_sales``, split by order month. Returns the stored facts.

    A rerun replaces the dimension tables and each month that it has lines for; it never
    adds to them. Rows are dealt by ranges of month and line id, so that a busy month is
    written by several tasks and a quiet one gives no crowd of small files.
    """
    dimensions = {
        "dim_customer": customer_history_scd2(tables["shopper"], tables["shopper_change"]),
        "dim_product": tables["catalog_product"], "dim_employee": tables["staff_member"]}
    for name, rows in dimensions.items():
        rows.write.mode("overwrite").parquet(f"{out}/{name}")
    # Stored ranges let Spark split a customer who has a large share of the orders.
    ranges = f"{out}/customer_ranges"
    version_ranges(spark.read.parquet(f"{out}/dim_customer")).write.mode("overwrite").parquet(ranges)
    facts = sales_facts(tables["purchase_order"], tables["order_line"], spark.read.parquet(ranges))
    (facts.withColumn("order_month", month_of("order_day"))
     .repartitionByRange("order_month", "order_item_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("order_month").parquet(f"{out}/fact_sales"))
    return spark.read.parquet(f"{out}/fact_sales").select(*FACT_COLUMNS)
