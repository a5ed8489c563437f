"""Daily series, trend and forecast queries and their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.functions import money
from shopledger.functions.dates import day_of
from shopledger.operators import forecast as ops
from shopledger.operators import sales as sales_ops
from shopledger.operators.lines import known_lines
from shopledger.plans.common_sql import DAILY_SALES_CTE, LINE_AMOUNTS_CTE
from shopledger.sources.tables import read_tables


def _filled(spark, location) -> DataFrame:
    t = read_tables(spark, location)
    return ops.fill_daily_gaps(sales_ops.daily_sales(t["purchase_order"], t["order_line"]))


def fill_daily_gaps(spark: SparkSession, location: str) -> DataFrame:
    return _filled(spark, location)


def rolling_mean(spark: SparkSession, location: str) -> DataFrame:
    return ops.rolling_mean(_filled(spark, location))


def daily_sales_timeseries(spark: SparkSession, location: str) -> DataFrame:
    """The published series: gap-filled revenue and its seven-day mean."""
    return (ops.rolling_mean(_filled(spark, location))
            .select(F.col("day").alias("date"), F.col("revenue").alias("actual_revenue"),
                    F.col("moving_avg").alias("rolling_7d"))
            .orderBy("date"))


def linear_trend(spark: SparkSession, location: str) -> DataFrame:
    return ops.linear_trend(_filled(spark, location))


def project_trend(spark: SparkSession, location: str) -> DataFrame:
    return ops.project_trend(_filled(spark, location))


def revenue_forecast(spark: SparkSession, location: str) -> DataFrame:
    return ops.revenue_forecast(_filled(spark, location))


def revenue_anomaly_days(spark: SparkSession, location: str) -> DataFrame:
    return ops.revenue_anomaly_days(_filled(spark, location))


def product_daily_sales(orders: DataFrame, lines: DataFrame,
                        products: DataFrame) -> DataFrame:
    """``product_id, day, revenue`` for catalogued products, known orders."""
    return (known_lines(orders, lines)
            .join(products.select("product_id"), "product_id", "left_semi")
            .groupBy("product_id", day_of("order_date").alias("day"))
            .agg(money.exact_sum("net").alias("revenue")))


def product_revenue_forecast(spark: SparkSession, location: str) -> DataFrame:
    """The 30-day forecast per product, each series fitted on its own.

    The per-product series are not materialised day by day: the fit only needs
    sums over the days with sales (see ``sparse_revenue_forecast``)."""
    t = read_tables(spark, location)
    daily = product_daily_sales(t["purchase_order"], t["order_line"], t["catalog_product"])
    return ops.sparse_revenue_forecast(daily, by=["product_id"])


FILL_DAILY_GAPS_SQL = "WITH " + DAILY_SALES_CTE + " SELECT day, revenue FROM filled ORDER BY day"

ROLLING_MEAN_SQL = "WITH " + DAILY_SALES_CTE + " SELECT day, revenue, moving_avg FROM smoothed"

DAILY_SALES_TIMESERIES_SQL = "WITH " + DAILY_SALES_CTE + """
SELECT day AS date, revenue AS actual_revenue, moving_avg AS rolling_7d FROM smoothed ORDER BY day"""

LINEAR_TREND_SQL = "WITH " + DAILY_SALES_CTE + " SELECT slope, intercept FROM stats"

PROJECT_TREND_SQL = "WITH " + DAILY_SALES_CTE + " SELECT day, trend FROM projected"

REVENUE_FORECAST_SQL = "WITH " + DAILY_SALES_CTE + """
SELECT day, 0.5 * greatest(trend, 0.0) + 0.5 * last_moving_avg AS predicted_revenue FROM projected"""

REVENUE_ANOMALY_DAYS_SQL = "WITH " + DAILY_SALES_CTE + """,
scored AS (
  SELECT day, revenue,
         COUNT(*) OVER w AS n, AVG(CAST(revenue AS DOUBLE)) OVER w AS baseline,
         stddev_pop(CAST(revenue AS DOUBLE)) OVER w AS s
  FROM filled WINDOW w AS (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT day, revenue, baseline, (CAST(revenue AS DOUBLE) - baseline) / s AS z
FROM scored WHERE n = 28 AND s > 0 AND abs(CAST(revenue AS DOUBLE) - baseline) > 3 * s"""

PRODUCT_REVENUE_FORECAST_SQL = "WITH " + LINE_AMOUNTS_CTE + """,
daily AS (
  SELECT l.product_id, CAST(o.order_date AS DATE) AS day, CAST(SUM(l.net) AS DECIMAL(38,6)) AS revenue
  FROM line_amounts l JOIN purchase_order o ON o.order_id = l.order_id
  WHERE l.product_id IN (SELECT product_id FROM catalog_product)
  GROUP BY 1, 2
),
bounds AS (SELECT product_id, MIN(day) AS d0, MAX(day) AS d1 FROM daily GROUP BY 1),
filled AS (
  SELECT g.product_id, g.day, COALESCE(d.revenue, 0) AS revenue
  FROM (SELECT product_id, d0, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS day
        FROM bounds) g
  LEFT JOIN daily d ON d.product_id = g.product_id AND d.day = g.day
),
smoothed AS (
  SELECT product_id, day, CAST(revenue AS DOUBLE) AS y,
         AVG(CAST(revenue AS DOUBLE)) OVER (PARTITION BY product_id ORDER BY day
                                            ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma,
         CAST(day - MIN(day) OVER (PARTITION BY product_id) AS DOUBLE) AS x
  FROM filled
),
stats AS (
  SELECT product_id, MIN(day) AS first_day, MAX(day) AS last_day,
         CASE WHEN COUNT(*) = 1 THEN 0.0 ELSE regr_slope(y, x) END AS slope,
         CASE WHEN COUNT(*) = 1 THEN MAX(y) ELSE regr_intercept(y, x) END AS intercept,
         arg_max(ma, day) AS m
  FROM smoothed GROUP BY product_id
)
SELECT product_id, CAST(last_day + h * INTERVAL 1 DAY AS DATE) AS day,
       0.5 * greatest(intercept + slope * CAST(CAST(last_day + h * INTERVAL 1 DAY AS DATE) - first_day AS DOUBLE), 0.0)
       + 0.5 * m AS predicted_revenue
FROM stats, (SELECT unnest(range(1, 31)) AS h)"""


def forecast_backtest(spark: SparkSession, location: str) -> DataFrame:
    """The error that the 30-day forecast would have had at each past month end."""
    return ops.forecast_backtest(fill_daily_gaps(spark, location))


FORECAST_BACKTEST_SQL = "WITH " + DAILY_SALES_CTE + """,
fits AS (
  SELECT o.day AS origin, ANY_VALUE(o.moving_avg) AS m,
         CASE WHEN COUNT(*) = 1 THEN 0.0
              ELSE regr_slope(CAST(f.revenue AS DOUBLE), CAST(f.day - o.day AS DOUBLE)) END AS slope,
         CASE WHEN COUNT(*) = 1 THEN MAX(CAST(f.revenue AS DOUBLE))
              ELSE regr_intercept(CAST(f.revenue AS DOUBLE), CAST(f.day - o.day AS DOUBLE)) END AS at_origin
  FROM smoothed o JOIN filled f ON f.day <= o.day
  WHERE o.day = last_day(o.day) AND o.day + 30 <= (SELECT MAX(day) FROM filled)
  GROUP BY 1
),
days AS (
  SELECT origin, f.revenue, CAST(f.revenue AS DOUBLE) AS y, m,
         0.5 * greatest(at_origin + slope * CAST(f.day - origin AS DOUBLE), 0.0) + 0.5 * m AS forecast
  FROM fits JOIN filled f ON f.day > origin AND f.day <= origin + 30
)
SELECT origin, CAST(SUM(revenue) AS DECIMAL(38,6)) AS actual, SUM(forecast) AS predicted,
       AVG(abs(y - forecast)) AS mean_abs_error, AVG(abs(y - m)) AS baseline_abs_error
FROM days GROUP BY origin"""
