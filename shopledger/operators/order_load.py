"""Loading orders whose customers, staff, products and lookups are named, not numbered.

A batch names a customer or staff member by email, a product by SKU, and a status or
method by its name. Names match ignoring case and accents, untrimmed. Each kind of name is
turned into a map from name to id once, and stored: a join with a stored map can be split
where many rows of the batch share a name, which one with a fresh aggregate can't.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.functions.text import folded, plain
from shopledger.operators.integrity import key_holders
from shopledger.operators.lines import parts_for
from shopledger.schema import spec
from shopledger.session import run_dir
from shopledger.sources.files import append_rows, counted, read_stored, table_exists

#: Column of the batch, the table that has the name, its column, and the id it stands for.
ORDER_NAMES = (("customer_email", "shopper", "email", "customer_id"),
               ("employee_email", "staff_member", "email", "employee_id"),
               ("status_name", "order_status", "status_name", "order_status_id"),
               ("method_name", "order_method", "method_name", "order_method_id"))
LINE_NAMES = (("sku", "catalog_product", "sku", "product_id"),)
PAYMENT_NAMES = (("method_name", "payment_method", "method_name", "payment_method_id"),)
OPTIONAL = {"employee_id"}  # an order may have no staff member

LOADED = ["customer_id", "employee_id", "order_status_id", "order_method_id", "address_id"]


def _stored(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def _stored_and_counted(frame: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Counting rows as they are written saves a scan of them."""
    observed, obs = counted(frame, f"stored:{path}")
    return _stored(observed, path), int(obs.get["rows"])


def name_maps(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """A stored map for each id column: ``name, id, matches``, with the primary address and
    how many there are for customers."""
    maps = {}
    for _, table, column, id_col in (*ORDER_NAMES, *LINE_NAMES, *PAYMENT_NAMES):
        holders = key_holders(tables[table], column, id_col)
        if table == "shopper":
            primary = (tables["shopper_address"].where("is_primary").groupBy("customer_id")
                       .agg(F.count(F.lit(1)).alias("primaries"),
                            F.min("address_id").alias("address_id")))
            holders = (holders.join(primary, holders["id"] == primary["customer_id"], "left")
                       .drop("customer_id"))
        # Collation belongs to the comparison, so names are stored as plain text.
        maps[id_col] = _stored(holders.withColumn("name", plain("name")),
                               f"{folder}/{id_col}")
    return maps


def spelled_as_in(rows: DataFrame, column: str, names: DataFrame) -> DataFrame:
    """The map ``names`` with a row for each spelling of a name in ``column`` of ``rows``.

    Comparing texts without case and accents is slow, and a large join does it many times per row.
    With this map it is done once per spelling, and the rows are joined by plain text.
    """
    spellings = rows.select(plain(column).alias("_spelling")).where("_spelling is not null").distinct()
    return (spellings.join(names, folded("_spelling") == folded("name"))
            .withColumn("name", F.col("_spelling")).drop("_spelling"))


def resolve_names(rows: DataFrame, names, maps: Mapping[str, DataFrame],
                  comparable: Callable[[str], Column] = folded) -> DataFrame:
    """Add each id that a name stands for, and to ``reasons`` why a row can't be loaded.

    An id is null where its name is null, unknown or held by several rows. The last is
    always a reason, the others are unless the id is optional. Names are equal if ``comparable``
    makes them so; ``plain`` is for maps that have each spelling of the rows.
    """
    reasons: list[Column] = []
    for column, _, _, id_col in names:
        found = maps[id_col].select(
            comparable("name").alias("_name"), F.when(F.col("matches") == 1, F.col("id")).alias(id_col),
            F.col("matches").alias("_matches"),
            *[c for c in ("primaries", "address_id") if c in maps[id_col].columns])
        rows = (rows.withColumn("_wanted", comparable(column))
                .join(found, F.col("_wanted") == F.col("_name"), "left")
                .withColumn(f"_{id_col}", F.coalesce("_matches", F.lit(0)))
                .drop("_wanted", "_name", "_matches"))
        matches = F.col(f"_{id_col}")
        reasons.append(F.when(matches > 1, F.lit(f"ambiguous {column}")))
        if id_col not in OPTIONAL:
            reasons.append(F.when(matches == 0, F.lit(f"unknown {column}")))
    if "primaries" in rows.columns:
        reasons.append(F.when((F.col("_customer_id") == 1) & (F.col("primaries") > 1),
                              F.lit("several primary addresses")))
    return (rows.withColumn("reasons", F.array_compact(F.array(*reasons)))
            .drop("primaries", *[f"_{id_col}" for *_, id_col in names]))


def _append_new(spark: SparkSession, path: str, table: str, rows: DataFrame) -> None:
    key = spec(table).key
    if table_exists(spark, path):
        rows = rows.join(read_stored(spark, path, table).select(key), key, "left_anti")
    append_rows(spark, path, table, rows.select(*spec(table).column_names))


def load_named_orders(spark: SparkSession, orders: DataFrame, lines: DataFrame,
                      payments: DataFrame, tables: Mapping[str, DataFrame],
                      target: str) -> DataFrame:
    """Load a batch of orders with their lines and payments into the tables under ``target``.

    An order is rejected if its customer, status or method is unknown, any of its names is held
    by several rows, or its customer has several primary addresses; it gets the primary
    address, if there is one. A line or payment is rejected with its order, or if its product
    or method is not held by exactly one row. Identical lines count once.

    Orders are appended before their lines and payments, and rows whose key is stored
    already are passed over, so a batch that stopped midway or runs again adds only what
    is missing. Rejects of a run go to ``<target>/_rejects/<table>`` with their reasons, in
    place of those of the run before. Returns a row per order of the batch: whether it
    was loaded, its ids (null if rejected), and how many lines and payments it has in it.
    """
    work = run_dir(spark, "order-load")
    maps = name_maps(tables, f"{work}/names")
    judged, order_count = _stored_and_counted(resolve_names(orders, ORDER_NAMES, maps),
                                              f"{work}/orders")
    accepted = F.size("reasons") == 0

    def quarantine(rows: DataFrame, table: str) -> None:
        (rows.where(~accepted).select(*{spec(table).key: 0, "order_id": 0}, "reasons")
         .write.mode("overwrite").parquet(f"{target}/_rejects/{table}"))

    _append_new(spark, f"{target}/purchase_order", "purchase_order", judged.where(accepted))
    quarantine(judged, "purchase_order")
    # Few lines are repeated, so a task that looks for copies holds nearly all lines it reads.
    lines, line_count = _stored_and_counted(lines, f"{work}/lines")
    # Dealt out in parts of bounded size, by line and then by order, it holds no more as tables grow.
    parts = max(parts_for(order_count), parts_for(line_count))
    skus = _stored(spelled_as_in(lines, "sku", maps["product_id"]), f"{work}/skus")
    lines = resolve_names(lines.repartition(parts, spec("order_line").key).distinct(), LINE_NAMES,
                          {"product_id": skus}, plain)
    by_order = judged.repartition(parts, "order_id")
    known = by_order.select("order_id", accepted.alias("_accepted"))
    result = by_order.select("order_id", accepted.alias("loaded"),
                             *[F.when(accepted, F.col(c)).alias(c) for c in LOADED])
    payments = resolve_names(payments, PAYMENT_NAMES, maps)
    for table, rows, count in (("order_line", lines, "lines_loaded"),
                               ("order_payment", payments, "payments_loaded")):
        of_order = F.when(F.col("_accepted").isNull(), F.lit("unknown order")).when(
            ~F.col("_accepted"), F.lit("rejected order"))
        part = (rows.repartition(parts, "order_id")
                .join(known, "order_id", "left")
                .withColumn("reasons", F.array_compact(F.array_append("reasons", of_order)))
                .drop("_accepted"))
        part = _stored(part, f"{work}/{table}")
        _append_new(spark, f"{target}/{table}", table, part.where(accepted))
        quarantine(part, table)
        counts = (part.where(accepted).select("order_id").repartition(parts, "order_id")
                  .groupBy("order_id").agg(F.count(F.lit(1)).alias(count)))
        result = (result.join(counts, "order_id", "left")
                  .withColumn(count, F.coalesce(count, F.lit(0)).cast("bigint")))
    return result
