"""Sales reports over orders, lines, customers, staff, products and payments.

Every revenue figure is the exact sum of line ``net`` (see
:mod:`shopledger.operators.lines`). Orders of every status count. Reports that
need a descriptive column aggregate first and join the dimension last, so the
dimension join sees one row per group.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions import money
from shopledger.functions.dates import day_of, month_of, months_between_dates
from shopledger.operators.lines import known_lines, line_amounts, order_totals


def daily_sales(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """``day, revenue``: net revenue per calendar day of order date, ascending.

    Days without lines are absent; lines of unknown orders are dropped.
    """
    return (order_totals(orders, lines)
            .groupBy(day_of("order_date").alias("day"))
            .agg(money.exact_sum("order_total").alias("revenue"))
            .orderBy("day"))


def product_performance(lines: DataFrame, products: DataFrame,
                        orders: DataFrame) -> DataFrame:
    """Units and net revenue per sold, catalogued product; best sellers first."""
    return _best_sellers(known_lines(orders, lines), products)


def _best_sellers(sales: DataFrame, products: DataFrame) -> DataFrame:
    sold = (sales.groupBy("product_id")
            .agg(F.sum("quantity").cast("bigint").alias("qty_sold"),
                 money.exact_sum("net").alias("revenue")))
    return (sold.join(products.select("product_id", "sku", "product_name"), "product_id")
            .select("product_id", "sku", "product_name", "qty_sold", "revenue")
            .orderBy(F.desc("revenue"), F.asc("product_id")))


def _per_party(totals: DataFrame, party: DataFrame, key: str) -> DataFrame:
    agg = (totals.where(F.col(key).isNotNull())
           .groupBy(key)
           .agg(F.count(F.lit(1)).alias("orders_count"),
                money.exact_sum("order_total").alias("revenue")))
    return (party.select(key, "first_name", "last_name", "email")
            .join(agg, key, "inner")
            .orderBy(F.desc("revenue"), F.asc(key)))


def sales_by_order_and_product(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Net revenue and units per order and product, with the order's keys and date: enough for
    every sales report, so that a job which writes them all reads the lines once."""
    sold = (line_amounts(lines).groupBy("order_id", "product_id")
            .agg(money.exact_sum("net").alias("net"), F.sum("quantity").alias("quantity")))
    return sold.join(orders.select("order_id", "order_date", "customer_id", "employee_id"),
                     "order_id")


def _totals(sales: DataFrame) -> DataFrame:
    return (sales.groupBy("order_id", "order_date", "customer_id", "employee_id")
            .agg(money.exact_sum("net").alias("order_total")))


def buyers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Known buying customers with their orders, revenue and latest day."""
    return (_totals(sales).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("orders_count"),
                 money.exact_sum("order_total").alias("revenue"),
                 F.max(day_of("order_date")).alias("last_day"))
            .join(customers.select("customer_id", "first_name", "last_name", "email"),
                  "customer_id"))


def sales_reports(sales: DataFrame, buyers: DataFrame, orders: DataFrame,
                  tables: Mapping[str, DataFrame], as_of: dt.date) -> dict[str, DataFrame]:
    """The seven sales reports, from :func:`sales_by_order_and_product` and :func:`buyers`."""
    person = ["customer_id", "first_name", "last_name", "email"]
    return {
        "daily_sales": daily_revenue(sales).orderBy("day"),
        "product_performance": _best_sellers(sales, tables["catalog_product"]),
        "customer_ltv": buyers.select(*person, "orders_count", "revenue").orderBy(
            F.desc("revenue"), F.asc("customer_id")),
        "employee_sales": _per_party(_totals(sales), tables["staff_member"], "employee_id"),
        "payment_mix": payment_mix(tables["order_payment"], tables["payment_method"]),
        "status_funnel": status_funnel(orders, tables["order_status"]),
        "rfm": buyers.select(*person, F.datediff(F.lit(as_of), "last_day").alias("recency"),
                             F.col("orders_count").alias("frequency"),
                             F.col("revenue").alias("monetary")),
    }


def daily_revenue(sales: DataFrame) -> DataFrame:
    return (sales.groupBy(day_of("order_date").alias("day"))
            .agg(money.exact_sum("net").alias("revenue")))


def customer_ltv(customers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Historical spend and distinct orders per known buying customer.

    ``order_totals`` holds one row per order, so counting its rows counts
    distinct orders without a distinct aggregate.
    """
    return _per_party(order_totals(orders, lines), customers, "customer_id")


def employee_sales(staff: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders taken and net revenue per known staff member, active or not."""
    return _per_party(order_totals(orders, lines), staff, "employee_id")


def payment_mix(payments: DataFrame, methods: DataFrame) -> DataFrame:
    """``method_name, amount``: total paid per known payment method, descending.

    Payments are summed per method id before the lookup join, so the join sees
    one row per id whatever the payment volume.
    """
    per_id = payments.groupBy("payment_method_id").agg(F.sum("amount").alias("amount"))
    return (per_id.join(methods.select("payment_method_id", "method_name"),
                        "payment_method_id")
            .groupBy("method_name")
            .agg(F.sum("amount").cast(money.PAID).alias("amount"))
            .orderBy(F.desc("amount"), F.asc("method_name")))


def status_funnel(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """``status_name, orders_count``: orders per current known status, descending."""
    per_id = orders.groupBy("order_status_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_id.join(statuses.select("order_status_id", "status_name"),
                        "order_status_id")
            .groupBy("status_name")
            .agg(F.sum("n").cast("bigint").alias("orders_count"))
            .orderBy(F.desc("orders_count"), F.asc("status_name")))


def rfm(customers: DataFrame, orders: DataFrame, lines: DataFrame,
        as_of: dt.date) -> DataFrame:
    """Raw recency (days to ``as_of``), frequency and monetary per buying customer."""
    per_customer = (order_totals(orders, lines)
                    .groupBy("customer_id")
                    .agg(F.max(day_of("order_date")).alias("last_day"),
                         F.count(F.lit(1)).alias("frequency"),
                         money.exact_sum("order_total").alias("monetary")))
    return (customers.select("customer_id", "first_name", "last_name", "email")
            .join(per_customer, "customer_id", "inner")
            .select("customer_id", "first_name", "last_name", "email",
                    F.datediff(F.lit(as_of), F.col("last_day")).cast("int")
                     .alias("recency"),
                    "frequency", "monetary"))


def monthly_sales_by_method(orders: DataFrame, lines: DataFrame,
                            methods: DataFrame) -> DataFrame:
    """Net revenue and orders per calendar month and known order method."""
    totals = order_totals(orders, lines).join(
        orders.select("order_id", "order_method_id"), "order_id")
    per_id = (totals.groupBy(month_of("order_date").alias("month"), "order_method_id")
              .agg(F.count(F.lit(1)).alias("orders_count"),
                   money.exact_sum("order_total").alias("revenue")))
    return (per_id.join(methods.select("order_method_id", "method_name"), "order_method_id")
            .groupBy("month", "method_name")
            .agg(F.sum("orders_count").cast("bigint").alias("orders_count"),
                 money.exact_sum("revenue").alias("revenue"))
            .orderBy("month", "method_name"))


def sales_rollup(orders: DataFrame, lines: DataFrame, methods: DataFrame,
                 statuses: DataFrame) -> DataFrame:
    """Orders and revenue by (year, method, status) with subtotals per (year,
    method), per year and overall. Unknown lookup ids are named 'unknown'."""
    totals = order_totals(orders, lines).join(
        orders.select("order_id", "order_method_id"), "order_id")
    per_ids = (totals.groupBy(F.year("order_date").cast("int").alias("year"),
                              "order_method_id", "order_status_id")
               .agg(F.count(F.lit(1)).alias("n"),
                    money.exact_sum("order_total").alias("rev")))
    named = (per_ids
             .join(methods.select("order_method_id", F.col("method_name").alias("m")),
                   "order_method_id", "left")
             .join(statuses.select("order_status_id", F.col("status_name").alias("s")),
                   "order_status_id", "left")
             .select("year", "n", "rev",
                     F.coalesce("m", F.lit("unknown")).alias("order_method"),
                     F.coalesce("s", F.lit("unknown")).alias("status_name")))
    return (named.rollup("year", "order_method", "status_name")
            .agg(F.sum("n").cast("bigint").alias("orders_count"),
                 money.exact_sum("rev").alias("revenue"))
            .where(F.col("orders_count") > 0)
            .select("year", "order_method", "status_name", "orders_count", "revenue"))


def top_products_per_month(orders: DataFrame, lines: DataFrame, products: DataFrame,
                           k: int = 10) -> DataFrame:
    """The ``k`` products with the highest net revenue in each calendar month.

    Revenue is aggregated per (month, product) first; the ranking window then
    holds at most one row per product sold in a month.
    """
    per_month = (known_lines(orders, lines)
                 .join(products.select("product_id"), "product_id", "left_semi")
                 .groupBy(month_of("order_date").alias("month"), "product_id")
                 .agg(money.exact_sum("net").alias("revenue")))
    w = Window.partitionBy("month").orderBy(F.desc("revenue"), F.asc("product_id"))
    return (per_month.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("month", "rank", "product_id", "revenue"))


def cohort_retention(customers: DataFrame, orders: DataFrame,
                     lines: DataFrame) -> DataFrame:
    """Active customers per (first-order month, months since), with cohort size."""
    buying = (order_totals(orders, lines)
              .join(customers.select("customer_id"), "customer_id", "left_semi"))
    active = (buying.select("customer_id", month_of("order_date").alias("month"))
              .distinct())
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (active.join(cohorts, "customer_id")
            .groupBy("cohort_month",
                     months_between_dates("cohort_month", "month").alias("months_since"))
            .agg(F.count(F.lit(1)).alias("active_customers"))
            .join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "active_customers", "cohort_size"))


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers that no order names, whatever its status or lines."""
    return (customers.join(orders.select("customer_id"), "customer_id", "left_anti")
            .select("customer_id", "email", "created_at"))
