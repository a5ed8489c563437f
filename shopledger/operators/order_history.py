"""Orders seen against the same customer's earlier ones: history and double entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.functions import money
from shopledger.functions.dates import MICROS_PER_DAY, day_of, micros_between
from shopledger.operators.lines import order_totals, per_order_lines
from shopledger.operators.running import running
from shopledger.session import run_dir


def customer_history_at_order(orders: DataFrame, lines: DataFrame,
                              payments: DataFrame) -> DataFrame:
    """Per order, what was known about its customer just before it was placed.

    Everything that can be known becomes an event at the moment from which on it is known and belongs
    to an earlier order: an order at its date, a payment once both are past, lateness once the
    required date has gone by. Running sums over a customer's events then never see the future.
    """
    totals = per_order_lines(lines).select("order_id", "order_total")
    late = (F.col("required_date").isNotNull()
            & (F.col("shipped_date").isNull() | (F.col("shipped_date") > F.col("required_date"))))
    placed = orders.join(totals, "order_id", "left").select(
        "customer_id", F.col("order_date").alias("at"), F.col("order_date").alias("last"),
        F.lit(1).alias("orders"), F.col("order_total").alias("revenue"))
    overdue = orders.where(late).select(
        "customer_id", F.greatest("order_date", "required_date").alias("at"), F.lit(1).alias("late"))
    paid = payments.join(orders.select("order_id", "customer_id", "order_date"), "order_id").select(
        "customer_id", F.greatest("order_date", "paid_at").alias("at"), F.col("amount").alias("paid"),
        F.when(F.col("amount") < 0, 1).alias("refunds"))
    sums = ["orders", "revenue", "paid", "refunds", "late"]
    instants = (placed.unionByName(overdue, allowMissingColumns=True)
                .unionByName(paid, allowMissingColumns=True)
                .groupBy("customer_id", "at")
                .agg(F.max("last").alias("last"), *[F.sum(c).alias(c) for c in sums]))
    known = running(instants, ["customer_id"], ["at"],
                    {f"prior_{c}": (F.sum, c) for c in sums} | {"prior_last": (F.max, "last")},
                    current=False)
    known = known.select("customer_id", F.col("at").alias("order_date"), "prior_last",
                         *[f"prior_{c}" for c in sums])

    def or_zero(name: str, kind) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name)

    return (orders.select("order_id", "customer_id", "order_date")
            .join(known, ["customer_id", "order_date"], "left")
            .select("order_id", "customer_id", or_zero("prior_orders", "bigint"),
                    F.datediff(day_of("order_date"), day_of("prior_last")).alias("days_since_last"),
                    or_zero("prior_revenue", money.AMOUNT6), or_zero("prior_paid", money.PAID),
                    or_zero("prior_refunds", "bigint"), or_zero("prior_late", "bigint")))


def with_others_alike(rows: DataFrame, group: list[str]) -> DataFrame:
    """The ``rows`` that share their ``group`` with another row, and by chance a few more.

    Groups are counted by a hash of 64 bits, which takes the least room to shuffle. The hashes that
    repeat are stored: where they are few, Spark sends them to the rows and shuffles no row.
    """
    spark = rows.sparkSession
    folder = run_dir(spark, "rows-alike")
    rows.withColumn("_group", F.xxhash64(*group)).write.parquet(f"{folder}/rows")
    stored = spark.read.parquet(f"{folder}/rows")
    (stored.groupBy("_group").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_group")
     .write.parquet(f"{folder}/repeated"))
    return (stored.join(spark.read.parquet(f"{folder}/repeated"), "_group", "left_semi")
            .drop("_group"))


def double_entered_orders(orders: DataFrame, lines: DataFrame, hours: int = 24,
                          ranges: int | None = None) -> DataFrame:
    """Orders that repeat the contents of the same customer's order at most ``hours`` before.

    ``first_order_id`` is the order that a run of repeats began with. Contents are compared by two
    sums of 64-bit hashes of the lines, which don't depend on the order of lines and take one
    small row per order, however many lines it has. Most customers never order the same contents
    twice, so only orders that share theirs with another are put in order.
    """
    content = ["product_id", "quantity", "unit_price_at_sale", "discount_pct"]
    sums = {f"content_{seed}": F.sum(F.xxhash64(F.lit(seed), *content).cast("decimal(20,0)"))
            for seed in (1, 2)}
    group = ["customer_id", *sums]
    alike = with_others_alike(order_totals(orders, lines, **sums).select(
        *group, "order_date", "order_id", "order_total"), group)
    order = ["order_date", "order_id"]
    near = micros_between("previous", "order_date") <= F.lit(hours * MICROS_PER_DAY // 24)
    marked = (running(alike, group, order, {"previous": (F.max, "order_date")}, current=False,
                      ranges=ranges)
              .withColumn("repeat", F.coalesce(near, F.lit(False)))
              .withColumn("began", F.when(~F.col("repeat"), F.struct(*order))))
    return (running(marked, group, order, {"first": (F.max, "began")}, ranges=ranges)
            .where("repeat")
            .select("order_id", "customer_id", F.col("first.order_id").alias("first_order_id"),
                    "order_total"))
