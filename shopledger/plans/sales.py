"""Sales report queries and their reference SQL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shopledger.operators import lines as lines_ops
from shopledger.operators import sales as ops
from shopledger.plans.common_sql import LINE_AMOUNTS_CTE, ORDER_TOTALS_CTE
from shopledger.sources.tables import read_tables

AS_OF = dt.date(2025, 1, 1)


def line_amounts(spark: SparkSession, location: str) -> DataFrame:
    return lines_ops.line_amounts(read_tables(spark, location)["order_line"])


def order_totals(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return lines_ops.order_totals(t["purchase_order"], t["order_line"])


def daily_sales(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return ops.daily_sales(t["purchase_order"], t["order_line"])


def product_performance(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return ops.product_performance(t["order_line"], t["catalog_product"], t["purchase_order"])


def customer_ltv(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return ops.customer_ltv(t["shopper"], t["purchase_order"], t["order_line"])


def employee_sales(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return ops.employee_sales(t["staff_member"], t["purchase_order"], t["order_line"])


def payment_mix(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return ops.payment_mix(t["order_payment"], t["payment_method"])


def status_funnel(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return ops.status_funnel(t["purchase_order"], t["order_status"])


def rfm(spark: SparkSession, location: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = read_tables(spark, location)
    return ops.rfm(t["shopper"], t["purchase_order"], t["order_line"], as_of)


def monthly_sales_by_method(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return ops.monthly_sales_by_method(t["purchase_order"], t["order_line"], t["order_method"])


def sales_rollup(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return ops.sales_rollup(t["purchase_order"], t["order_line"], t["order_method"],
                            t["order_status"])


def top_products_per_month(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return ops.top_products_per_month(t["purchase_order"], t["order_line"],
                                      t["catalog_product"])


def cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return ops.cohort_retention(t["shopper"], t["purchase_order"], t["order_line"])


def customers_without_orders(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return ops.customers_without_orders(t["shopper"], t["purchase_order"])


LINE_AMOUNTS_SQL = "WITH " + LINE_AMOUNTS_CTE + " SELECT * FROM line_amounts"

ORDER_TOTALS_SQL = "WITH " + ORDER_TOTALS_CTE + " SELECT * FROM order_totals"

DAILY_SALES_SQL = "WITH " + ORDER_TOTALS_CTE + """
SELECT CAST(order_date AS DATE) AS day, CAST(SUM(order_total) AS DECIMAL(38,6)) AS revenue
FROM order_totals GROUP BY 1 ORDER BY 1"""

PRODUCT_PERFORMANCE_SQL = "WITH " + LINE_AMOUNTS_CTE + """
SELECT p.product_id, p.sku, p.product_name, CAST(SUM(l.quantity) AS BIGINT) AS qty_sold,
       CAST(SUM(l.net) AS DECIMAL(38,6)) AS revenue
FROM line_amounts l
JOIN catalog_product p ON p.product_id = l.product_id
WHERE l.order_id IN (SELECT order_id FROM purchase_order)
GROUP BY p.product_id, p.sku, p.product_name
ORDER BY revenue DESC, p.product_id"""

CUSTOMER_LTV_SQL = "WITH " + ORDER_TOTALS_CTE + """
SELECT c.customer_id, c.first_name, c.last_name, c.email,
       CAST(COUNT(*) AS BIGINT) AS orders_count, CAST(SUM(t.order_total) AS DECIMAL(38,6)) AS revenue
FROM shopper c JOIN order_totals t ON t.customer_id = c.customer_id
GROUP BY c.customer_id, c.first_name, c.last_name, c.email
ORDER BY revenue DESC, c.customer_id"""

EMPLOYEE_SALES_SQL = "WITH " + ORDER_TOTALS_CTE + """
SELECT e.employee_id, e.first_name, e.last_name, e.email,
       CAST(COUNT(*) AS BIGINT) AS orders_count, CAST(SUM(t.order_total) AS DECIMAL(38,6)) AS revenue
FROM staff_member e JOIN order_totals t ON t.employee_id = e.employee_id
GROUP BY e.employee_id, e.first_name, e.last_name, e.email
ORDER BY revenue DESC, e.employee_id"""

PAYMENT_MIX_SQL = """
SELECT m.method_name, CAST(SUM(p.amount) AS DECIMAL(20,2)) AS amount
FROM order_payment p JOIN payment_method m ON m.payment_method_id = p.payment_method_id
GROUP BY m.method_name ORDER BY amount DESC, m.method_name"""

STATUS_FUNNEL_SQL = """
SELECT s.status_name, CAST(COUNT(*) AS BIGINT) AS orders_count
FROM purchase_order o JOIN order_status s ON s.order_status_id = o.order_status_id
GROUP BY s.status_name ORDER BY orders_count DESC, s.status_name"""

RFM_SQL = "WITH " + ORDER_TOTALS_CTE + """
SELECT c.customer_id, c.first_name, c.last_name, c.email,
       CAST(DATE '2025-01-01' - MAX(CAST(t.order_date AS DATE)) AS INTEGER) AS recency,
       CAST(COUNT(*) AS BIGINT) AS frequency, CAST(SUM(t.order_total) AS DECIMAL(38,6)) AS monetary
FROM shopper c JOIN order_totals t ON t.customer_id = c.customer_id
GROUP BY c.customer_id, c.first_name, c.last_name, c.email"""

MONTHLY_SALES_BY_METHOD_SQL = "WITH " + ORDER_TOTALS_CTE + """
SELECT CAST(date_trunc('month', t.order_date) AS DATE) AS month, m.method_name,
       CAST(COUNT(*) AS BIGINT) AS orders_count, CAST(SUM(t.order_total) AS DECIMAL(38,6)) AS revenue
FROM order_totals t
JOIN purchase_order o ON o.order_id = t.order_id
JOIN order_method m ON m.order_method_id = o.order_method_id
GROUP BY 1, 2 ORDER BY 1, 2"""

SALES_ROLLUP_SQL = "WITH " + ORDER_TOTALS_CTE + """
SELECT CAST(year(t.order_date) AS INTEGER) AS year,
       COALESCE(m.method_name, 'unknown') AS order_method,
       COALESCE(s.status_name, 'unknown') AS status_name,
       CAST(COUNT(*) AS BIGINT) AS orders_count, CAST(SUM(t.order_total) AS DECIMAL(38,6)) AS revenue
FROM order_totals t
JOIN purchase_order o ON o.order_id = t.order_id
LEFT JOIN order_method m ON m.order_method_id = o.order_method_id
LEFT JOIN order_status s ON s.order_status_id = o.order_status_id
GROUP BY ROLLUP (1, 2, 3)"""

TOP_PRODUCTS_PER_MONTH_SQL = "WITH " + LINE_AMOUNTS_CTE + """,
per_month AS (
  SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, l.product_id,
         CAST(SUM(l.net) AS DECIMAL(38,6)) AS revenue
  FROM line_amounts l
  JOIN purchase_order o ON o.order_id = l.order_id
  WHERE l.product_id IN (SELECT product_id FROM catalog_product)
  GROUP BY 1, 2
)
SELECT month, rank, product_id, revenue FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY revenue DESC, product_id)
                 AS INTEGER) AS rank
  FROM per_month) WHERE rank <= 10"""

COHORT_RETENTION_SQL = "WITH " + ORDER_TOTALS_CTE + """,
active AS (
  SELECT DISTINCT t.customer_id, CAST(date_trunc('month', t.order_date) AS DATE) AS month
  FROM order_totals t WHERE t.customer_id IN (SELECT customer_id FROM shopper)
),
cohorts AS (SELECT customer_id, MIN(month) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT c.cohort_month,
       CAST((year(a.month) - year(c.cohort_month)) * 12 + month(a.month) - month(c.cohort_month)
            AS INTEGER) AS months_since,
       CAST(COUNT(*) AS BIGINT) AS active_customers, CAST(MAX(s.cohort_size) AS BIGINT) AS cohort_size
FROM active a JOIN cohorts c USING (customer_id) JOIN sizes s USING (cohort_month)
GROUP BY 1, 2"""

CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT customer_id, email, created_at FROM shopper
WHERE customer_id NOT IN (SELECT customer_id FROM purchase_order WHERE customer_id IS NOT NULL)"""
