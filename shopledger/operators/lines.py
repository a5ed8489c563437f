"""Order lines and per-order totals: the shared base of every revenue figure.

Lines arrive with identical repeated rows (the same ``order_item_id`` delivered
twice). They are removed with a keyed de-duplication over parts of bounded size. Revenue is then summed per order
before any join, so a join to orders or payments never multiplies a sum and the
join sides hold one row per order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.functions import money

ORDER_COLUMNS = ["order_id", "order_date", "required_date", "shipped_date", "employee_id",
                 "customer_id", "order_status_id"]
LINES_PER_TASK = 250_000


def parts_for(rows: DataFrame | int) -> int:
    """How many parts to deal ``rows``, or that many of them, out to, so that what a task holds
    doesn't grow with them."""
    return 1 + (rows if isinstance(rows, int) else rows.count()) // LINES_PER_TASK


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``order_item_id``; repeats are identical copies.

    Few lines are repeated, so a task that looks for copies holds nearly all lines it reads. They
    are dealt out by id first, so that this memory doesn't grow with the table.
    """
    return lines.repartition(parts_for(lines), "order_item_id").dropDuplicates(["order_item_id"])


def line_amounts(lines: DataFrame) -> DataFrame:
    """Each distinct line with exact ``gross``, ``discount`` and ``net``.

    Nothing is filtered: zero or negative quantities, discounts over 100 % and
    lines of unknown orders or products are kept as delivered.
    """
    return distinct_lines(lines).withColumns({
        "gross": money.gross().cast(money.AMOUNT6),
        "discount": money.discount().cast(money.AMOUNT6),
        "net": money.net().cast(money.AMOUNT6),
    })


def per_order_lines(lines: DataFrame, **more: Column) -> DataFrame:
    """``order_id, order_total, has_discount, line_count`` over distinct lines, and ``more``
    aggregates of them under their names.

    A partial aggregate per order: safe for a hot order because the map side
    combines before the shuffle.
    """
    return (line_amounts(lines)
            .groupBy("order_id")
            .agg(money.exact_sum("net").alias("order_total"),
                 F.max(F.when(F.col("discount_pct") > 0, 1).otherwise(0))
                  .cast("int").alias("has_discount"),
                 F.count(F.lit(1)).alias("line_count"),
                 *[value.alias(name) for name, value in more.items()]))


def order_totals(orders: DataFrame, lines: DataFrame, **more: Column) -> DataFrame:
    """Net total and discount flag per known order with at least one line.

    Columns: the order's keys and dates as stored, ``order_total decimal(38,6)``
    and ``has_discount int`` (1 when any line has a discount above 0). ``more`` are further
    aggregates of an order's lines, so that these are gone through once.
    """
    per_order = per_order_lines(lines, **more).drop("line_count")
    return (orders.select(*ORDER_COLUMNS)
            .join(per_order, "order_id", "inner")
            .select(*ORDER_COLUMNS, "order_total", "has_discount", *more))


def known_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Line amounts of lines whose order exists, with the order's date."""
    return (line_amounts(lines)
            .join(orders.select("order_id", "order_date"), "order_id", "inner"))
