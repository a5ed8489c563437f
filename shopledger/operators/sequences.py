"""Ordered-sequence analytics over orders: predecessors, buying episodes and
orders entered late.

A window partitioned by customer alone would put every order of a hot customer
(the walk-in guest account, say) into one task. These operators split the work
in two levels instead: a window per (customer, day), and a window over one
summary row per (customer, active day), whose size per customer is bounded by
the calendar span rather than by the customer's order volume. The global
"latest date so far" of late arrivals uses ranges of the order id in the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.dates import MICROS_PER_DAY, MICROS_PER_SECOND, day_of, \
    floor_div, micros_between
from shopledger.operators.integrity import in_ranges

SESSION_GAP_DAYS = 30
LATE_ENTRY_HOURS = 24


def previous_order(orders: DataFrame) -> DataFrame:
    """Each order with the same customer's previous order (by order date, then
    id): ``order_id, customer_id, order_date, previous_order_id,
    previous_order_date`` (NULL for a customer's first order)."""
    o = orders.select("order_id", "customer_id", "order_date", day_of("order_date").alias("_day"))
    within = Window.partitionBy("customer_id", "_day").orderBy("order_date", "order_id")
    local = o.select("*", F.lag("order_id").over(within).alias("_pid"),
                     F.lag("order_date").over(within).alias("_pdate"))
    last_of_day = (o.groupBy("customer_id", "_day")
                   .agg(F.max(F.struct("order_date", "order_id")).alias("_last")))
    across = Window.partitionBy("customer_id").orderBy("_day")
    carried = last_of_day.select("customer_id", "_day",
                                 F.lag("_last").over(across).alias("_before"))
    return (local.join(carried, ["customer_id", "_day"], "left")
            .select("order_id", "customer_id", "order_date",
                    F.coalesce("_pid", F.col("_before.order_id")).alias("previous_order_id"),
                    F.coalesce("_pdate", F.col("_before.order_date"))
                    .alias("previous_order_date")))


def repeat_purchase_intervals(orders: DataFrame) -> DataFrame:
    """Calendar days between each order and the customer's previous order."""
    return (previous_order(orders).where(F.col("previous_order_id").isNotNull())
            .select("order_id", "customer_id", "previous_order_id",
                    F.datediff(F.to_date("order_date"), F.to_date("previous_order_date"))
                    .cast("int").alias("days_since_previous")))


def customer_buying_sessions(orders: DataFrame, gap_days: int = SESSION_GAP_DAYS) -> DataFrame:
    """Buying episodes: a customer's orders by date, split where the gap to the
    previous order exceeds ``gap_days`` (exactly ``gap_days`` stays in).

    A day never splits an episode (its gaps are under a day), so episodes are
    found on one summary row per (customer, active day).
    """
    days = (orders.groupBy("customer_id", day_of("order_date").alias("_day"))
            .agg(F.min("order_date").alias("_first"), F.max("order_date").alias("_last"),
                 F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy("customer_id").orderBy("_day")
    prev_last = F.lag("_last").over(w)
    starts = days.withColumn(
        "_new", F.when(prev_last.isNull()
                       | (micros_between(prev_last, F.col("_first"))
                          > F.lit(gap_days * MICROS_PER_DAY)), 1).otherwise(0))
    numbered = starts.withColumn(
        "_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy("customer_id", "_session")
            .agg(F.min("_first").alias("session_start"), F.max("_last").alias("session_end"),
                 F.sum("_n").cast("bigint").alias("orders"))
            .select("customer_id", "session_start", "session_end", "orders"))


def late_order_arrivals(orders: DataFrame, hours: int = LATE_ENTRY_HOURS,
                        ranges: int | None = None) -> DataFrame:
    """Orders dated more than ``hours`` before the latest date of all orders with a
    smaller id (the ``mark``), with the lag in whole seconds.

    The running maximum over ids is computed within ranges of ids that hold about equal
    numbers of orders, then shifted by the maximum of all earlier ranges, a table with one
    row per range.
    """
    o = in_ranges(orders.select("order_id", "order_date"), ["order_id"], ranges=ranges)
    per_range = o.groupBy("_range").agg(F.max("order_date").alias("_max"))
    earlier = per_range.select("_range", F.max("_max").over(
        Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    within = Window.partitionBy("_range").orderBy("order_id").rowsBetween(
        Window.unboundedPreceding, -1)
    marked = (o.withColumn("_run", F.max("order_date").over(within))
              .join(earlier, "_range", "left")
              .withColumn("mark", F.greatest("_run", "_before")))
    lag_micros = micros_between(F.col("order_date"), F.col("mark"))
    return (marked.where(lag_micros > F.lit(hours * 3600 * MICROS_PER_SECOND))
            .select("order_id", "order_date", "mark",
                    floor_div(lag_micros, MICROS_PER_SECOND).alias("lag_seconds")))
