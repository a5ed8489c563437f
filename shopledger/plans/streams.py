"""Streaming queries over a table location: each streams its source table's files
to the end (``availableNow``), keeping state and progress in a checkpoint under
the shared work folder, and returns the resulting table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shopledger.plans import customers as customer_plans
from shopledger.plans import sales as sales_plans
from shopledger.plans import trust as trust_plans
from shopledger.session import run_dir
from shopledger.sources.tables import read_tables
from shopledger.streaming import alerts, customers, payments, sales
from shopledger.streaming.sinks import table_file_glob

NOW = dt.datetime(2025, 1, 1, 0, 0, 0)


def payment_stream_ingest(spark: SparkSession, location: str) -> DataFrame:
    work = run_dir(spark, "payment-ingest")
    payments.ingest_payments(spark, table_file_glob(location, "order_payment"),
                             f"{work}/table", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/table")


def payment_totals_stream(spark: SparkSession, location: str) -> DataFrame:
    work = run_dir(spark, "payment-totals")
    payments.stream_payment_totals(spark, table_file_glob(location, "order_payment"),
                                   f"{work}/table", f"{work}/checkpoint")
    return payments.payment_totals(spark, f"{work}/table")


def hourly_payment_windows(spark: SparkSession, location: str) -> DataFrame:
    work = run_dir(spark, "payment-windows")
    payments.stream_hourly_windows(spark, table_file_glob(location, "order_payment"),
                                   f"{work}/table", f"{work}/checkpoint")
    return payments.hourly_windows(spark, f"{work}/table", f"{work}/checkpoint")


def daily_sales_stream(spark: SparkSession, location: str) -> DataFrame:
    work = run_dir(spark, "daily-sales")
    orders = read_tables(spark, location)["purchase_order"]
    sales.stream_daily_sales(spark, table_file_glob(location, "order_line"), orders,
                             f"{work}/table", f"{work}/checkpoint")
    return sales.daily_sales(spark, f"{work}/table")


def customer_change_stream(spark: SparkSession, location: str,
                           now: dt.datetime = NOW) -> DataFrame:
    work = run_dir(spark, "customer-changes")
    stored = read_tables(spark, location)["shopper"]
    customers.stream_customer_changes(spark, table_file_glob(location, "shopper_change"),
                                      stored, f"{work}/state", f"{work}/checkpoint", now)
    return customers.current_customers(spark, stored, f"{work}/state")


def unpaid_order_alert_stream(spark: SparkSession, location: str) -> DataFrame:
    """Orders that nobody has paid anything on within 14 days, watched as they stream in."""
    work = run_dir(spark, "unpaid-orders")
    alerts.stream_unpaid_orders(
        spark, table_file_glob(location, "purchase_order"),
        table_file_glob(location, "order_payment"), f"{work}/table", f"{work}/checkpoint")
    return alerts.unpaid_orders(spark, f"{work}/table")


PAYMENT_STREAM_INGEST_SQL = "SELECT * FROM order_payment"

PAYMENT_TOTALS_STREAM_SQL = trust_plans.ORDER_PAYMENTS_SQL

DAILY_SALES_STREAM_SQL = sales_plans.DAILY_SALES_SQL

HOURLY_PAYMENT_WINDOWS_SQL = """
SELECT date_trunc('hour', paid_at) AS window_start, payment_method_id,
       CAST(COUNT(*) AS BIGINT) AS payments, CAST(SUM(amount) AS DECIMAL(20,2)) AS amount
FROM order_payment GROUP BY 1, 2"""

CUSTOMER_CHANGE_STREAM_SQL = customer_plans.CUSTOMER_CHANGE_APPLY_SQL

UNPAID_ORDER_ALERT_STREAM_SQL = """
SELECT order_id, customer_id, order_date, order_date + INTERVAL 14 DAY AS deadline
FROM purchase_order o
WHERE order_date + INTERVAL 14 DAY < (SELECT MAX(paid_at) FROM order_payment)
  AND NOT EXISTS (SELECT 1 FROM order_payment p WHERE p.order_id = o.order_id AND p.amount > 0
                  AND p.paid_at <= o.order_date + INTERVAL 14 DAY)"""
