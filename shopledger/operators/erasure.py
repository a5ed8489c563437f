"""Erasing the personal data of deleted customers for good."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.operators.customers import customer_soft_delete

TABLES = ("shopper", "shopper_address", "purchase_order", "shopper_note", "shopper_change")
ERASED, REMOVED_ADDRESSES = "erased_customer", "removed_address"
PERSONAL = ("first_name", "last_name", "email", "phone")


class ErasureIncomplete(RuntimeError):
    """A written table still holds personal data of an erased customer."""


def _blank_customer() -> dict[str, Column]:
    """What an erased customer's row has in place of personal data. The email stays unique."""
    return {"first_name": F.lit(""), "last_name": F.lit(""), "phone": F.lit(None).cast("string"),
            "email": F.concat(F.lit("erased-"), F.col("customer_id").cast("string"),
                              F.lit("@example.invalid"))}


def _marked(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows with ``_hit``: whether ``keys`` has the row's ``key``."""
    keys = keys.select(F.col(key).alias("_key"), F.lit(True).alias("_hit"))
    return rows.join(keys, rows[key] == F.col("_key"), "left").drop("_key")


def _replaced(rows: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    """The rows with these values where ``_hit`` is set, and all others as they were."""
    return rows.withColumns({c: F.when(F.col("_hit"), v).otherwise(F.col(c))
                             for c, v in values.items()}).drop("_hit")


def personal_data_left(tables: Mapping[str, DataFrame], erased: DataFrame,
                       removed_addresses: DataFrame) -> DataFrame:
    """``table_name, rows``: how many rows still tell something about an erased customer."""
    def left(name: str, keys: DataFrame, key: str, where: Column) -> DataFrame:
        return (tables[name].join(keys, key, "left_semi").where(where)
                .agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows")))

    differs = [~F.col(c).eqNullSafe(v) for c, v in _blank_customer().items()]
    any_set = [F.col(c).isNotNull() for c in PERSONAL]
    return reduce(DataFrame.unionAll, [
        left("shopper", erased, "customer_id", reduce(Column.__or__, differs)),
        left("shopper_address", erased, "customer_id", F.lit(True)),
        left("shopper_note", erased, "customer_id", F.lit(True)),
        left("shopper_change", erased, "customer_id", reduce(Column.__or__, any_set)),
        left("purchase_order", removed_addresses, "address_id", F.lit(True))])


def write_erased(spark: SparkSession, tables: Mapping[str, DataFrame], out: str) -> DataFrame:
    """Write all five tables under ``out`` without the personal data of deleted customers.

    A customer is deleted if the change feed has a delete for the id. The row stays with blank
    names, no phone and a stand-in email. Addresses and notes go, feed rows lose
    their personal values, and orders stay, without an address that went. ``out`` must be new, so
    that no table is written over. The ids of erased customers and removed addresses are stored
    first: read back as plain tables they let Spark split customers with many rows.

    The written tables are then checked, and :class:`ErasureIncomplete` is raised if anything
    is left. Returns a row per erased customer with what was removed, blanked and kept. On
    its own result the job changes nothing.
    """
    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    def counted(rows: DataFrame, value: Column, name: str) -> DataFrame:
        return (rows.join(erased, "customer_id", "left_semi").groupBy("customer_id")
                .agg(value.alias(name)))

    customers, addresses, orders, notes, changes = (tables[name] for name in TABLES)
    erased = stored(customer_soft_delete(customers, changes).where(F.col("deleted_at").isNotNull())
                    .groupBy("customer_id").agg(F.min("deleted_at").alias("deleted_at")), ERASED)
    removed = stored(addresses.join(erased, "customer_id", "left_semi")
                     .select("address_id").distinct(), REMOVED_ADDRESSES)
    no_text = F.lit(None).cast("string")
    new = {
        "shopper": _replaced(_marked(customers, "customer_id", erased), _blank_customer()),
        "shopper_address": addresses.join(erased, "customer_id", "left_anti"),
        "purchase_order": _replaced(_marked(orders, "address_id", removed),
                                    {"address_id": F.lit(None).cast("bigint")}),
        "shopper_note": notes.join(erased, "customer_id", "left_anti"),
        "shopper_change": _replaced(_marked(changes, "customer_id", erased),
                                    dict.fromkeys(PERSONAL, no_text)),
    }
    new = {name: stored(rows.select(*tables[name].columns), name) for name, rows in new.items()}
    left = {r["table_name"]: r["rows"]
            for r in personal_data_left(new, erased, removed).where("rows > 0").collect()}
    if left:
        raise ErasureIncomplete(f"rows with personal data of erased customers: {left}")

    rows, was_set = F.count(F.lit(1)), F.coalesce(*PERSONAL).isNotNull()
    counts = [counted(addresses, rows, "addresses_removed"), counted(notes, rows, "notes_removed"),
              counted(changes.where(was_set), F.count_distinct("change_id"), "changes_blanked"),
              counted(new["purchase_order"], rows, "orders_kept")]
    result = reduce(lambda a, b: a.join(b, "customer_id", "left"), counts, erased)
    return result.fillna(0, [c.columns[-1] for c in counts])
