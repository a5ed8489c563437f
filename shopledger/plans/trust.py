"""Reconciliation and data-trust queries and their reference SQL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shopledger.operators import trust as ops
from shopledger.plans.common_sql import LEDGER_CTE, LINE_AMOUNTS_CTE, ORDER_TOTALS_CTE, \
    RECONCILIATION_CTE
from shopledger.schema import spec
from shopledger.sources.tables import read_tables

AS_OF = dt.date(2025, 1, 1)


def _olp(spark, location):
    t = read_tables(spark, location)
    return t, t["purchase_order"], t["order_line"], t["order_payment"]


def order_payments(spark: SparkSession, location: str) -> DataFrame:
    return ops.order_payments(read_tables(spark, location)["order_payment"])


def order_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    _, o, l, p = _olp(spark, location)
    return ops.order_reconciliation(o, l, p)


def shipment_timeliness(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return ops.shipment_timeliness(t["purchase_order"], t["order_line"])


def paid_status(spark: SparkSession, location: str) -> DataFrame:
    _, o, l, p = _olp(spark, location)
    return ops.paid_status(o, l, p)


def order_ledger(spark: SparkSession, location: str) -> DataFrame:
    _, o, l, p = _olp(spark, location)
    return ops.order_ledger(o, l, p)


def item_stats(spark: SparkSession, location: str) -> DataFrame:
    return ops.item_stats(read_tables(spark, location)["order_line"])


def price_mismatches(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return ops.price_mismatches(t["order_line"], t["catalog_product"])


def product_price_drift(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return ops.product_price_drift(t["order_line"], t["catalog_product"])


def employee_assignment(spark: SparkSession, location: str) -> DataFrame:
    return ops.employee_assignment(read_tables(spark, location)["purchase_order"])


def email_quality(spark: SparkSession, location: str) -> DataFrame:
    return ops.email_quality(read_tables(spark, location)["shopper"])


def fulfillment_rates(spark: SparkSession, location: str) -> DataFrame:
    _, o, l, p = _olp(spark, location)
    return ops.fulfillment_rates(ops.ledger_rows(o, l, p))


def payment_rates(spark: SparkSession, location: str) -> DataFrame:
    _, o, l, p = _olp(spark, location)
    return ops.payment_rates(ops.ledger_rows(o, l, p))


def discount_rates(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return ops.discount_rates(t["purchase_order"], t["order_line"])


def trust_summary(spark: SparkSession, location: str) -> DataFrame:
    t, o, l, p = _olp(spark, location)
    return ops.trust_summary(o, l, p, t["shopper"])


def monthly_trust_summary(spark: SparkSession, location: str) -> DataFrame:
    _, o, l, p = _olp(spark, location)
    return ops.monthly_trust_summary(ops.ledger_rows(o, l, p))


def order_balance_due(spark: SparkSession, location: str,
                      as_of: dt.date = AS_OF) -> DataFrame:
    _, o, l, p = _olp(spark, location)
    return ops.order_balance_due(ops.order_reconciliation(o, l, p), as_of)


def unmatched_payments(spark: SparkSession, location: str) -> DataFrame:
    _, o, l, p = _olp(spark, location)
    return ops.unmatched_payments(p, o, l)


def employee_scorecard(spark: SparkSession, location: str) -> DataFrame:
    t, o, l, p = _olp(spark, location)
    return ops.employee_scorecard(t["staff_member"], ops.ledger_rows(o, l, p))


ORDER_PAYMENTS_SQL = """
SELECT order_id, CAST(SUM(amount) AS DECIMAL(20,2)) AS paid_amount, MIN(paid_at) AS first_paid_at
FROM order_payment GROUP BY order_id"""

ORDER_RECONCILIATION_SQL = "WITH " + RECONCILIATION_CTE + " SELECT * FROM order_reconciliation"

SHIPMENT_TIMELINESS_SQL = "WITH " + LEDGER_CTE + """
SELECT order_id, shipped_date IS NOT NULL AS is_shipped, required_date IS NOT NULL AS has_required,
       on_time, late_days FROM ledger"""

PAID_STATUS_SQL = "WITH " + LEDGER_CTE + """
SELECT order_id, order_total, paid_amount, paid_status FROM ledger"""

ORDER_LEDGER_SQL = "WITH " + LEDGER_CTE + """
SELECT order_id, order_date, required_date, shipped_date, late_days, on_time, paid_status,
       order_total, paid_amount, has_discount FROM ledger"""

ITEM_STATS_SQL = "WITH " + LINE_AMOUNTS_CTE + """
SELECT CAST(COUNT(*) AS BIGINT) AS item_count,
       CAST(COALESCE(SUM(gross), 0) AS DECIMAL(38,6)) AS gross_amount,
       CAST(COALESCE(SUM(discount), 0) AS DECIMAL(38,6)) AS discounted_amount,
       CAST(SUM(discount_pct) AS DOUBLE) / NULLIF(COUNT(*), 0) AS avg_item_discount,
       CAST(COUNT(*) FILTER (WHERE discount_pct >= 20) AS BIGINT) AS high_discount_items
FROM line_amounts"""

PRICE_MISMATCHES_SQL = "WITH " + LINE_AMOUNTS_CTE + """
SELECT l.order_item_id, l.order_id, l.product_id, l.unit_price_at_sale, p.unit_price,
       CAST(abs(l.unit_price_at_sale - p.unit_price) AS DECIMAL(11,2)) AS diff
FROM line_amounts l JOIN catalog_product p ON p.product_id = l.product_id
WHERE abs(l.unit_price_at_sale - p.unit_price) > 0.01"""

PRODUCT_PRICE_DRIFT_SQL = "WITH " + LINE_AMOUNTS_CTE + """,
priced AS (
  SELECT l.product_id, CAST(abs(l.unit_price_at_sale - p.unit_price) AS DECIMAL(11,2)) AS diff
  FROM line_amounts l JOIN catalog_product p ON p.product_id = l.product_id
)
SELECT product_id, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(*) FILTER (WHERE diff > 0.01) AS BIGINT) AS mismatched_lines,
       MAX(diff) FILTER (WHERE diff > 0.01) AS max_diff,
       CAST(COUNT(*) FILTER (WHERE diff > 0.01) AS DOUBLE) / COUNT(*) AS mismatch_share
FROM priced GROUP BY product_id HAVING COUNT(*) FILTER (WHERE diff > 0.01) > 0"""

EMPLOYEE_ASSIGNMENT_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS total_orders, CAST(COUNT(employee_id) AS BIGINT) AS with_employee,
       CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(employee_id) AS DOUBLE) / COUNT(*) END
         AS employee_assignment_rate
FROM purchase_order"""

_INVALID_EMAIL = "(email IS NULL OR email = '' OR NOT contains(email, '@'))"

EMAIL_QUALITY_SQL = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS total_customers,
       CAST(COUNT(*) FILTER (WHERE {_INVALID_EMAIL}) AS BIGINT) AS invalid_email,
       CASE WHEN COUNT(*) > 0
            THEN CAST(COUNT(*) FILTER (WHERE {_INVALID_EMAIL}) AS DOUBLE) / COUNT(*) END
         AS invalid_email_rate
FROM shopper"""

_LEDGER_KPI_COLUMNS = """
  CAST(COUNT(*) AS BIGINT) AS total_orders,
  CASE WHEN COUNT(required_date) > 0 THEN CAST(SUM(on_time) AS DOUBLE) / COUNT(required_date) END
    AS on_time_ship_rate,
  CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(shipped_date) AS DOUBLE) / COUNT(*) END AS fulfillment_rate,
  CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE paid_status = 'paid') AS DOUBLE) / COUNT(*) END
    AS full_payment_rate,
  CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE paid_status = 'partial') AS DOUBLE) / COUNT(*) END
    AS partial_payment_rate,
  CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE paid_status = 'unpaid') AS DOUBLE) / COUNT(*) END
    AS unpaid_rate,
  CAST(COUNT(*) FILTER (WHERE paid_status = 'overpaid') AS BIGINT) AS overpaid_orders,
  CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE has_discount = 1) AS DOUBLE) / COUNT(*) END
    AS discount_order_rate"""

FULFILLMENT_RATES_SQL = "WITH " + LEDGER_CTE + f""",
k AS (SELECT {_LEDGER_KPI_COLUMNS} FROM ledger)
SELECT total_orders, on_time_ship_rate, fulfillment_rate FROM k"""

PAYMENT_RATES_SQL = "WITH " + LEDGER_CTE + f""",
k AS (SELECT {_LEDGER_KPI_COLUMNS} FROM ledger)
SELECT full_payment_rate, partial_payment_rate, unpaid_rate, overpaid_orders FROM k"""

DISCOUNT_RATES_SQL = "WITH " + ORDER_TOTALS_CTE + """
SELECT (SELECT CASE WHEN COUNT(*) > 0
                    THEN CAST(COUNT(*) FILTER (WHERE has_discount = 1) AS DOUBLE) / COUNT(*) END
        FROM order_totals) AS discount_order_rate,
       (SELECT CASE WHEN SUM(gross) > 0 THEN CAST(SUM(discount) AS DOUBLE) / CAST(SUM(gross) AS DOUBLE) END
        FROM line_amounts) AS effective_discount_rate"""

TRUST_SUMMARY_SQL = "WITH " + LEDGER_CTE + f""",
k AS (SELECT {_LEDGER_KPI_COLUMNS} FROM ledger),
d AS (SELECT CASE WHEN SUM(gross) > 0 THEN CAST(SUM(discount) AS DOUBLE) / CAST(SUM(gross) AS DOUBLE) END
             AS effective_discount_rate FROM line_amounts),
e AS (SELECT CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(employee_id) AS DOUBLE) / COUNT(*) END AS r
      FROM purchase_order),
q AS ({EMAIL_QUALITY_SQL}),
rows AS (
  SELECT 0 AS pos, 'total_orders' AS metric, CAST(total_orders AS DOUBLE) AS value FROM k
  UNION ALL SELECT 1, 'on_time_ship_rate', on_time_ship_rate FROM k
  UNION ALL SELECT 2, 'fulfillment_rate', fulfillment_rate FROM k
  UNION ALL SELECT 3, 'full_payment_rate', full_payment_rate FROM k
  UNION ALL SELECT 4, 'partial_payment_rate', partial_payment_rate FROM k
  UNION ALL SELECT 5, 'unpaid_rate', unpaid_rate FROM k
  UNION ALL SELECT 6, 'overpaid_orders', CAST(overpaid_orders AS DOUBLE) FROM k
  UNION ALL SELECT 7, 'discount_order_rate', discount_order_rate FROM k
  UNION ALL SELECT 8, 'effective_discount_rate', effective_discount_rate FROM d
  UNION ALL SELECT 9, 'employee_assignment_rate', r FROM e
  UNION ALL SELECT 10, 'total_customers', CAST(total_customers AS DOUBLE) FROM q
  UNION ALL SELECT 11, 'invalid_email_count', CAST(invalid_email AS DOUBLE) FROM q
  UNION ALL SELECT 12, 'invalid_email_rate', invalid_email_rate FROM q
)
SELECT metric, value FROM rows ORDER BY pos"""

MONTHLY_TRUST_SUMMARY_SQL = "WITH " + LEDGER_CTE + f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, {_LEDGER_KPI_COLUMNS}
FROM ledger GROUP BY 1"""

ORDER_BALANCE_DUE_SQL = "WITH " + RECONCILIATION_CTE + """
SELECT order_id, customer_id, order_date, order_total, paid_amount,
       CAST(order_total - paid_amount AS DECIMAL(38,6)) AS balance_due,
       CAST(DATE '2025-01-01' - CAST(order_date AS DATE) AS INTEGER) AS days_outstanding
FROM order_reconciliation WHERE paid_amount < order_total"""

UNMATCHED_PAYMENTS_SQL = "WITH " + LINE_AMOUNTS_CTE + """
SELECT p.payment_id, p.order_id, p.amount, p.paid_at,
       CASE WHEN o.order_id IS NULL THEN 'unknown_order' ELSE 'order_without_lines' END AS reason
FROM order_payment p LEFT JOIN purchase_order o ON o.order_id = p.order_id
WHERE o.order_id IS NULL OR p.order_id NOT IN (SELECT order_id FROM line_amounts)"""

EMPLOYEE_SCORECARD_SQL = "WITH " + LEDGER_CTE + """
SELECT employee_id, CAST(COUNT(*) AS BIGINT) AS orders_count,
       CAST(SUM(order_total) AS DECIMAL(38,6)) AS revenue,
       CASE WHEN COUNT(required_date) > 0 THEN CAST(SUM(on_time) AS DOUBLE) / COUNT(required_date) END
         AS on_time_ship_rate,
       CAST(COUNT(*) FILTER (WHERE paid_status = 'paid') AS DOUBLE) / COUNT(*) AS full_payment_rate
FROM ledger WHERE employee_id IN (SELECT employee_id FROM staff_member)
GROUP BY employee_id"""



def order_status_consistency(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return ops.order_status_consistency(t["purchase_order"], t["order_status"],
                                        t["order_line"], t["order_payment"])


ORDER_STATUS_CONSISTENCY_SQL = """
WITH o AS (
  SELECT o.*, lower(trim(s.status_name)) AS status, s.order_status_id IS NOT NULL AS known,
         EXISTS (SELECT 1 FROM order_line l WHERE l.order_id = o.order_id) AS has_lines,
         EXISTS (SELECT 1 FROM order_payment p WHERE p.order_id = o.order_id) AS has_pay
  FROM purchase_order o LEFT JOIN order_status s ON s.order_status_id = o.order_status_id
),
r AS (
  SELECT order_id, 'unknown_status' AS rule, * EXCLUDE (order_id) FROM o WHERE NOT known
  UNION ALL SELECT order_id, 'shipped_while_open', * EXCLUDE (order_id) FROM o
    WHERE status IN ('pending', 'paid') AND shipped_date IS NOT NULL
  UNION ALL SELECT order_id, 'shipped_without_date', * EXCLUDE (order_id) FROM o
    WHERE status = 'shipped' AND shipped_date IS NULL
  UNION ALL SELECT order_id, 'shipped_before_ordered', * EXCLUDE (order_id) FROM o
    WHERE shipped_date < order_date
  UNION ALL SELECT order_id, 'required_before_ordered', * EXCLUDE (order_id) FROM o
    WHERE required_date < order_date
  UNION ALL SELECT order_id, 'shipped_without_lines', * EXCLUDE (order_id) FROM o
    WHERE status = 'shipped' AND NOT has_lines
  UNION ALL SELECT order_id, 'paid_without_payment', * EXCLUDE (order_id) FROM o
    WHERE status = 'paid' AND NOT has_pay
)
SELECT order_id, rule, order_status_id, order_date, required_date, shipped_date FROM r"""


def refund_report(spark: SparkSession, location: str) -> DataFrame:
    return ops.refund_report(read_tables(spark, location)["order_payment"])


REFUND_REPORT_SQL = """
WITH r AS (
  SELECT order_id, payment_method_id, CAST(COUNT(*) AS BIGINT) AS refunds,
         -SUM(amount) AS refunded, MIN(paid_at) AS first_refund_at
  FROM order_payment WHERE amount < 0 GROUP BY order_id, payment_method_id
),
p AS (
  SELECT order_id, SUM(amount) AS paid, MIN(paid_at) AS first_paid_at
  FROM order_payment WHERE amount > 0 GROUP BY order_id
)
SELECT r.order_id, r.payment_method_id, refunds, refunded, first_refund_at, first_paid_at,
       CAST(date_diff('day', CAST(first_paid_at AS DATE), CAST(first_refund_at AS DATE)) AS INT)
         AS days_to_refund,
       CASE WHEN paid > 0 THEN CAST(refunded AS DOUBLE) / CAST(paid AS DOUBLE) END
         AS refunded_share
FROM r LEFT JOIN p USING (order_id)"""


def payment_reference_quality(spark: SparkSession, location: str) -> DataFrame:
    return ops.payment_reference_quality(read_tables(spark, location)["order_payment"],
                                         spec("order_payment").lengths["reference"])


PAYMENT_REFERENCE_QUALITY_SQL = """
SELECT payment_method_id, CAST(date_trunc('month', paid_at) AS DATE) AS month,
       CAST(COUNT(*) AS BIGINT) AS payments,
       CAST(COUNT(*) FILTER (WHERE reference IS NULL OR trim(reference) = '') AS BIGINT)
         AS missing,
       CAST(COUNT(*) FILTER (WHERE trim(reference) <> '' AND reference <> trim(reference))
         AS BIGINT) AS padded,
       CAST(COUNT(*) FILTER (WHERE trim(reference) <> '' AND reference <> upper(reference))
         AS BIGINT) AS lower_case,
       CAST(COUNT(*) FILTER (WHERE length(reference) > 120) AS BIGINT) AS over_length
FROM order_payment GROUP BY payment_method_id, month"""


def monthly_refund_share(spark: SparkSession, location: str) -> DataFrame:
    """Refunds per month of order, with the days from order to refund."""
    _, o, l, p = _olp(spark, location)
    return ops.monthly_refund_share(o, l, p)


MONTHLY_REFUND_SHARE_SQL = "WITH " + ORDER_TOTALS_CTE + """,
months AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
         CAST(SUM(order_total) AS DECIMAL(38,6)) AS revenue
  FROM order_totals GROUP BY 1
),
refunds AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, amount,
         CAST(date_diff('day', CAST(order_date AS DATE), CAST(paid_at AS DATE)) AS INTEGER) AS lag
  FROM order_payment JOIN order_totals USING (order_id) WHERE amount < 0
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY lag) AS place,
         COUNT(*) OVER (PARTITION BY month) AS n
  FROM refunds
),
shares AS (
  SELECT month, COUNT(*) AS refunds, -SUM(amount) AS refunded, MIN(lag) AS lag_min,
         MIN(lag) FILTER (WHERE 100 * place >= 50 * n) AS lag_p50,
         MIN(lag) FILTER (WHERE 100 * place >= 90 * n) AS lag_p90, MAX(lag) AS lag_max
  FROM ranked GROUP BY month
)
SELECT month, revenue, COALESCE(refunds, 0) AS refunds,
       CAST(COALESCE(refunded, 0) AS DECIMAL(20,2)) AS refunded_amount,
       CASE WHEN revenue > 0 THEN CAST(COALESCE(refunded, 0) AS DOUBLE) / CAST(revenue AS DOUBLE)
       END AS refund_share, lag_min, lag_p50, lag_p90, lag_max
FROM months LEFT JOIN shares USING (month)"""
