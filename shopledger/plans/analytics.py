"""Order-sequence and approximate analytics queries, with reference SQL where the
result is exact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopledger.operators import approx, sequences, trust
from shopledger.operators.lines import order_totals
from shopledger.sources.tables import read_tables

SAMPLE_SEED = 42


def repeat_purchase_intervals(spark: SparkSession, location: str) -> DataFrame:
    return sequences.repeat_purchase_intervals(read_tables(spark, location)["purchase_order"])


def customer_buying_sessions(spark: SparkSession, location: str) -> DataFrame:
    return sequences.customer_buying_sessions(read_tables(spark, location)["purchase_order"])


def late_order_arrivals(spark: SparkSession, location: str) -> DataFrame:
    return sequences.late_order_arrivals(read_tables(spark, location)["purchase_order"])


def approx_daily_buyers(spark: SparkSession, location: str) -> DataFrame:
    return approx.approx_daily_buyers(read_tables(spark, location)["purchase_order"])


def order_total_percentiles(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return approx.order_total_percentiles(order_totals(t["purchase_order"], t["order_line"]))


def heavy_hitter_products(spark: SparkSession, location: str) -> DataFrame:
    return approx.heavy_hitter_products(read_tables(spark, location)["order_line"])


def stratified_order_sample(spark: SparkSession, location: str,
                            seed: int = SAMPLE_SEED) -> DataFrame:
    """A 1 % sample of the order ledger drawn within each order status."""
    t = read_tables(spark, location)
    ledger = trust.ledger_rows(t["purchase_order"], t["order_line"], t["order_payment"])
    return (approx.stratified_sample(ledger, "order_status_id", "order_id", 0.01, seed)
            .select(*trust.LEDGER_COLUMNS))


REPEAT_PURCHASE_INTERVALS_SQL = """
SELECT order_id, customer_id, previous_order_id,
       CAST(CAST(order_date AS DATE) - CAST(previous_order_date AS DATE) AS INTEGER)
         AS days_since_previous
FROM (
  SELECT order_id, customer_id, order_date,
         lag(order_id) OVER w AS previous_order_id, lag(order_date) OVER w AS previous_order_date
  FROM purchase_order WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id)
) WHERE previous_order_id IS NOT NULL"""

CUSTOMER_BUYING_SESSIONS_SQL = """
WITH g AS (
  SELECT customer_id, order_date,
         CASE WHEN lag(order_date) OVER w IS NULL
                OR epoch_us(order_date) - epoch_us(lag(order_date) OVER w) > 30 * 86400000000
              THEN 1 ELSE 0 END AS new_session
  FROM purchase_order WINDOW w AS (PARTITION BY customer_id ORDER BY order_date)
),
s AS (
  SELECT *, SUM(new_session) OVER (PARTITION BY customer_id ORDER BY order_date
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM g
)
SELECT customer_id, MIN(order_date) AS session_start, MAX(order_date) AS session_end,
       CAST(COUNT(*) AS BIGINT) AS orders
FROM s GROUP BY customer_id, sid"""

LATE_ORDER_ARRIVALS_SQL = """
SELECT order_id, order_date, mark,
       CAST(floor((epoch_us(mark) - epoch_us(order_date)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM (
  SELECT order_id, order_date,
         MAX(order_date) OVER (ORDER BY order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS mark
  FROM purchase_order
) WHERE epoch_us(mark) - epoch_us(order_date) > CAST(86400000000 AS BIGINT)"""
