"""Account queries over a folder of tables, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopledger.operators import accounts as ops
from shopledger.operators import order_history
from shopledger.plans.common_sql import LEDGER_CTE, ORDER_TOTALS_CTE
from shopledger.sources.tables import read_tables


def customer_statement(spark: SparkSession, location: str) -> DataFrame:
    """Every charge and payment per customer, with the balance after it."""
    t = read_tables(spark, location)
    return ops.customer_statement(t["purchase_order"], t["order_line"], t["order_payment"])


CUSTOMER_STATEMENT_SQL = "WITH " + ORDER_TOTALS_CTE + """,
entries AS (
  SELECT customer_id, order_date AS entry_at, 'order' AS kind, order_id AS entry_id,
         order_total AS amount
  FROM order_totals
  UNION ALL
  SELECT o.customer_id, p.paid_at, 'payment', p.payment_id, CAST(-p.amount AS DECIMAL(38,6))
  FROM order_payment p JOIN purchase_order o USING (order_id)
)
SELECT *, CAST(SUM(amount) OVER (PARTITION BY customer_id ORDER BY entry_at, kind, entry_id
                                 ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,6)) AS balance
FROM entries"""


def credit_application(spark: SparkSession, location: str) -> DataFrame:
    """Which overpaid orders settle which open orders of the same customer, and by how much."""
    t = read_tables(spark, location)
    return ops.credit_application(t["purchase_order"], t["order_line"], t["order_payment"])


CREDIT_APPLICATION_SQL = "WITH " + LEDGER_CTE + """,
gaps AS (
  SELECT customer_id, order_id, order_date, paid_status = 'overpaid' AS credit,
         CASE WHEN paid_status = 'overpaid' THEN paid_amount - order_total
              ELSE order_total - paid_amount END AS gap
  FROM ledger WHERE paid_status <> 'paid'
),
stretches AS (
  SELECT *, SUM(gap) OVER (PARTITION BY customer_id, credit ORDER BY order_date, order_id
                           ROWS UNBOUNDED PRECEDING) AS stop
  FROM gaps WHERE gap > 0
)
SELECT c.customer_id, c.order_id AS credit_order_id, d.order_id AS debt_order_id,
       CAST(least(c.stop, d.stop) - greatest(c.stop - c.gap, d.stop - d.gap) AS DECIMAL(38,6))
         AS amount
FROM stretches c JOIN stretches d
  ON c.customer_id = d.customer_id AND c.credit AND NOT d.credit
     AND c.stop - c.gap < d.stop AND d.stop - d.gap < c.stop"""


def receivables_aging(spark: SparkSession, location: str) -> DataFrame:
    """What customers owed at every past month end, by the age of the order."""
    t = read_tables(spark, location)
    return ops.receivables_aging(t["purchase_order"], t["order_line"], t["order_payment"])


RECEIVABLES_AGING_SQL = "WITH " + ORDER_TOTALS_CTE + """,
months AS (
  SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS month_end
  FROM (SELECT unnest(generate_series(date_trunc('month', MIN(order_date)),
                                      date_trunc('month', MAX(order_date)),
                                      INTERVAL 1 MONTH)) AS m FROM order_totals)
),
seen AS (
  SELECT m.month_end, o.order_id, CAST(o.order_date AS DATE) AS day, o.order_total,
         COALESCE(SUM(p.amount), 0) AS paid
  FROM months m JOIN order_totals o ON CAST(o.order_date AS DATE) <= m.month_end
  LEFT JOIN order_payment p ON p.order_id = o.order_id AND CAST(p.paid_at AS DATE) <= m.month_end
  GROUP BY ALL
),
judged AS (
  SELECT *, month_end - day AS age, order_total - paid AS owed,
         CAST(paid AS DOUBLE) >= CAST(order_total AS DOUBLE) * 1.001 AS over,
         CAST(paid AS DOUBLE) < CAST(order_total AS DOUBLE) * 0.999
           AND NOT CAST(paid AS DOUBLE) >= CAST(order_total AS DOUBLE) * 1.001 AS due
  FROM seen
)
SELECT month_end, COUNT(*) FILTER (due) AS open_orders,
       CAST(COALESCE(SUM(owed) FILTER (due AND age <= 30), 0) AS DECIMAL(38,6)) AS due_0_30,
       CAST(COALESCE(SUM(owed) FILTER (due AND age BETWEEN 31 AND 60), 0) AS DECIMAL(38,6))
         AS due_31_60,
       CAST(COALESCE(SUM(owed) FILTER (due AND age BETWEEN 61 AND 90), 0) AS DECIMAL(38,6))
         AS due_61_90,
       CAST(COALESCE(SUM(owed) FILTER (due AND age > 90), 0) AS DECIMAL(38,6)) AS due_over_90,
       CAST(COALESCE(SUM(-owed) FILTER (over), 0) AS DECIMAL(38,6)) AS overpaid
FROM judged GROUP BY month_end"""


def customer_history_at_order(spark: SparkSession, location: str) -> DataFrame:
    """What was known about the customer when each order was placed."""
    t = read_tables(spark, location)
    return order_history.customer_history_at_order(t["purchase_order"], t["order_line"],
                                                   t["order_payment"])


CUSTOMER_HISTORY_AT_ORDER_SQL = "WITH " + ORDER_TOTALS_CTE + """,
earlier AS (
  SELECT o.order_id, o.order_date AS t, e.order_id AS earlier_id, e.order_date,
         e.required_date < o.order_date
           AND (e.shipped_date IS NULL OR e.shipped_date > e.required_date) AS late
  FROM purchase_order o JOIN purchase_order e
    ON e.customer_id = o.customer_id AND e.order_date < o.order_date
),
orders AS (
  SELECT order_id, COUNT(*) AS n, MAX(e.order_date) AS latest, SUM(order_total) AS revenue,
         COUNT(*) FILTER (late) AS late
  FROM earlier e LEFT JOIN (SELECT order_id AS earlier_id, order_total FROM order_totals)
    USING (earlier_id) GROUP BY order_id
),
paid AS (
  SELECT e.order_id, SUM(amount) AS paid, COUNT(*) FILTER (amount < 0) AS refunds
  FROM earlier e JOIN order_payment p ON p.order_id = e.earlier_id AND p.paid_at < e.t
  GROUP BY e.order_id
)
SELECT o.order_id, o.customer_id, COALESCE(n, 0) AS prior_orders,
       CAST(o.order_date AS DATE) - CAST(latest AS DATE) AS days_since_last,
       CAST(COALESCE(revenue, 0) AS DECIMAL(38,6)) AS prior_revenue,
       CAST(COALESCE(paid, 0) AS DECIMAL(20,2)) AS prior_paid,
       COALESCE(refunds, 0) AS prior_refunds, COALESCE(late, 0) AS prior_late
FROM purchase_order o LEFT JOIN orders USING (order_id) LEFT JOIN paid USING (order_id)"""


def double_entered_orders(spark: SparkSession, location: str) -> DataFrame:
    """Orders probably entered twice, with the revenue they would wrongly add."""
    t = read_tables(spark, location)
    return order_history.double_entered_orders(t["purchase_order"], t["order_line"])


DOUBLE_ENTERED_ORDERS_SQL = "WITH " + ORDER_TOTALS_CTE + """,
contents AS (
  SELECT order_id, string_agg(concat_ws('/', product_id, quantity, unit_price_at_sale,
                                        discount_pct), ','
                              ORDER BY product_id, quantity, unit_price_at_sale, discount_pct)
           AS content
  FROM line_amounts GROUP BY order_id
),
dated AS (
  SELECT t.*, content, order_date <= INTERVAL 24 HOUR + LAG(order_date) OVER w AS repeats
  FROM order_totals t JOIN contents USING (order_id)
  WINDOW w AS (PARTITION BY customer_id, content ORDER BY order_date, order_id)
)
SELECT order_id, customer_id, first_order_id, order_total
FROM (SELECT *, LAST_VALUE(CASE WHEN repeats THEN NULL ELSE order_id END IGNORE NULLS) OVER (
               PARTITION BY customer_id, content ORDER BY order_date, order_id
               ROWS UNBOUNDED PRECEDING) AS first_order_id
      FROM dated)
WHERE repeats"""
