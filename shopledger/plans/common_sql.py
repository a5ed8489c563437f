"""SQL fragments shared by the reference queries (DuckDB dialect).

The tables are views named after themselves. Order lines are de-duplicated with
``DISTINCT`` because repeated rows are identical copies. Money is multiplied by
0.01 instead of divided by 100 so that it stays an exact decimal.
"""

LINE_AMOUNTS_CTE = """
line_amounts AS (
  SELECT order_item_id, order_id, product_id, quantity, unit_price_at_sale, discount_pct,
         CAST(quantity * unit_price_at_sale AS DECIMAL(38,6)) AS gross,
         CAST(quantity * unit_price_at_sale * discount_pct * 0.01 AS DECIMAL(38,6)) AS discount,
         CAST(quantity * unit_price_at_sale
              - quantity * unit_price_at_sale * discount_pct * 0.01 AS DECIMAL(38,6)) AS net
  FROM (SELECT DISTINCT * FROM order_line) l
)"""

ORDER_TOTALS_CTE = LINE_AMOUNTS_CTE + """,
order_totals AS (
  SELECT o.order_id, o.order_date, o.required_date, o.shipped_date, o.employee_id,
         o.customer_id, o.order_status_id, p.order_total, p.has_discount
  FROM purchase_order o
  JOIN (SELECT order_id, CAST(SUM(net) AS DECIMAL(38,6)) AS order_total,
               CAST(MAX(CASE WHEN discount_pct > 0 THEN 1 ELSE 0 END) AS INTEGER) AS has_discount
        FROM line_amounts GROUP BY order_id) p USING (order_id)
)"""

RECONCILIATION_CTE = ORDER_TOTALS_CTE + """,
order_payments AS (
  SELECT order_id, CAST(SUM(amount) AS DECIMAL(20,2)) AS paid_amount,
         MIN(paid_at) AS first_paid_at
  FROM order_payment GROUP BY order_id
),
order_reconciliation AS (
  SELECT t.*, COALESCE(p.paid_amount, CAST(0 AS DECIMAL(20,2))) AS paid_amount,
         p.first_paid_at
  FROM order_totals t LEFT JOIN order_payments p USING (order_id)
)"""

LEDGER_CTE = RECONCILIATION_CTE + """,
ledger AS (
  SELECT r.*,
         CASE WHEN shipped_date IS NOT NULL AND required_date IS NOT NULL
                   AND shipped_date <= required_date THEN 1 ELSE 0 END AS on_time,
         CASE WHEN shipped_date IS NOT NULL AND required_date IS NOT NULL
              THEN CAST(floor((epoch_us(shipped_date) - epoch_us(required_date))
                              / 86400000000.0) AS BIGINT) END AS late_days,
         CASE WHEN CAST(paid_amount AS DOUBLE) >= CAST(order_total AS DOUBLE) * 1.001
                THEN 'overpaid'
              WHEN CAST(paid_amount AS DOUBLE) >= CAST(order_total AS DOUBLE) * 0.999
                THEN 'paid'
              WHEN CAST(paid_amount AS DOUBLE) > 0 THEN 'partial'
              ELSE 'unpaid' END AS paid_status
  FROM order_reconciliation r
)"""

DAILY_SALES_CTE = ORDER_TOTALS_CTE + """,
daily_sales AS (
  SELECT CAST(order_date AS DATE) AS day, CAST(SUM(order_total) AS DECIMAL(38,6)) AS revenue
  FROM order_totals GROUP BY 1
),
filled AS (
  SELECT g.day, COALESCE(d.revenue, CAST(0 AS DECIMAL(38,6))) AS revenue
  FROM (SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day
        FROM daily_sales) g
  LEFT JOIN daily_sales d USING (day)
),
smoothed AS (
  SELECT day, revenue,
         AVG(CAST(revenue AS DOUBLE)) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
           AS moving_avg
  FROM filled
),
stats AS (
  SELECT MIN(day) AS first_day, MAX(day) AS last_day,
         CASE WHEN COUNT(*) = 1 THEN 0.0
              ELSE regr_slope(CAST(revenue AS DOUBLE), CAST(day - (SELECT MIN(day) FROM filled) AS DOUBLE)) END AS slope,
         CASE WHEN COUNT(*) = 1 THEN MAX(CAST(revenue AS DOUBLE))
              ELSE regr_intercept(CAST(revenue AS DOUBLE), CAST(day - (SELECT MIN(day) FROM filled) AS DOUBLE)) END AS intercept,
         arg_max(moving_avg, day) AS last_moving_avg
  FROM smoothed
  HAVING COUNT(*) > 0
),
projected AS (
  SELECT CAST(last_day + h * INTERVAL 1 DAY AS DATE) AS day,
         intercept + slope * CAST(CAST(last_day + h * INTERVAL 1 DAY AS DATE) - first_day AS DOUBLE) AS trend,
         last_moving_avg
  FROM stats, (SELECT unnest(range(1, 31)) AS h)
)"""
