"""Batch jobs: the nightly sales export, the data-trust export, CSV report
writing, raw table ingest and the batch load.

Each job takes an output folder; when none is given it uses a fresh folder under
the cluster's shared work folder (``spark.checkpoint.dir``). Row counts come from
observations taken while the executors write, so no report passes through the
driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.operators import forecast as forecast_ops
from shopledger.operators import loading, mart
from shopledger.operators import sales as sales_ops
from shopledger.operators import trust as trust_ops
from shopledger.schema import ALL_TABLES, DATABASE_TABLES
from shopledger.session import run_dir
from shopledger.sources.files import counted, read_csv_text, write_csv, write_csv_reports
from shopledger.sources.tables import read_tables

AS_OF = dt.date(2025, 1, 1)
LOAD_TIME = dt.datetime(2025, 1, 1, 0, 0, 0)


def _summary(spark: SparkSession, counts: list[tuple[str, int]], name_col: str = "report"
             ) -> DataFrame:
    return spark.createDataFrame(counts, f"{name_col} string, rows bigint")


def sales_reports_export(spark: SparkSession, location: str, out: str | None = None,
                         as_of: dt.date = AS_OF) -> DataFrame:
    """Write the seven sales reports, the daily series and the 30-day forecast as
    CSV folders under ``out``; the two series reports are skipped without sales.

    Every table is read once: orders, and what was sold per order and product, are stored in a
    work folder first, and all reports start from there."""
    out, work = out or run_dir(spark, "sales-reports"), run_dir(spark, "sales-work")
    t = read_tables(spark, location)
    t["purchase_order"].write.parquet(f"{work}/orders")
    orders = spark.read.parquet(f"{work}/orders")
    sales_ops.sales_by_order_and_product(orders, t["order_line"]).write.parquet(f"{work}/sales")
    sales = spark.read.parquet(f"{work}/sales")
    # Two reports list the buyers, so these are stored too.
    sales_ops.buyers(sales, t["shopper"]).write.parquet(f"{work}/buyers")
    reports = sales_ops.sales_reports(sales, spark.read.parquet(f"{work}/buyers"), orders, t, as_of)
    counts = write_csv_reports([*reports.items()], out)
    if counts[0][1] > 0:
        filled = forecast_ops.fill_daily_gaps(sales_ops.daily_revenue(sales))
        series = (forecast_ops.rolling_mean(filled)
                  .select(F.col("day").alias("date"), F.col("revenue").alias("actual_revenue"),
                          F.col("moving_avg").alias("rolling_7d"))
                  .orderBy("date"))
        counts += write_csv_reports(
            [("daily_sales_timeseries", series),
             ("daily_sales_forecast_30d",
              forecast_ops.revenue_forecast(filled).orderBy("day"))], out)
    return _summary(spark, counts)


def trust_reports_export(spark: SparkSession, location: str, out: str | None = None
                         ) -> DataFrame:
    """Write the five data-trust reports under ``out/trust``. The per-order ledger
    is computed once, persisted, and feeds both the ledger report and the KPIs."""
    out = (out or run_dir(spark, "trust-reports")) + "/trust"
    t = read_tables(spark, location)
    orders, lines, payments = t["purchase_order"], t["order_line"], t["order_payment"]
    ledger = trust_ops.ledger_rows(orders, lines, payments).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        reports = [
            ("trust_dashboard_summary",
             trust_ops.trust_summary(orders, lines, payments, t["shopper"], ledger=ledger)),
            ("payment_and_fulfillment_by_order", ledger.select(*trust_ops.LEDGER_COLUMNS)),
            ("order_status_distribution", sales_ops.status_funnel(orders, t["order_status"])),
            ("payment_method_mix", sales_ops.payment_mix(payments, t["payment_method"])),
            ("product_price_mismatches",
             trust_ops.price_mismatches(lines, t["catalog_product"]).drop("order_item_id")),
        ]
        counts = write_csv_reports(reports, out)
    finally:
        ledger.unpersist()
    return _summary(spark, counts)


def csv_report_write(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Write the order ledger as CSV and return it as read back from the files."""
    out = out or run_dir(spark, "ledger-csv")
    t = read_tables(spark, location)
    ledger = trust_ops.order_ledger(t["purchase_order"], t["order_line"], t["order_payment"])
    write_csv(ledger, out)
    return read_csv_text(spark, out, trust_ops.LEDGER_COLUMNS)


def raw_table_ingest(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Read the twelve table files under their declared schemas (refusing a missing
    or retyped column) and store each as a typed Parquet table, rows as delivered."""
    out = out or run_dir(spark, "raw-ingest")
    t = read_tables(spark, location)
    counts = []
    for name in ALL_TABLES:
        observed, obs = counted(t[name], f"ingest:{name}")
        observed.write.mode("overwrite").parquet(f"{out}/{name}")
        counts.append((name, int(obs.get["rows"])))
    return _summary(spark, counts, "table_name")


def order_batch_load(spark: SparkSession, location: str, out: str | None = None,
                     now: dt.datetime = LOAD_TIME) -> DataFrame:
    """Load the eleven tables as one batch into empty tables, parents first."""
    out = out or run_dir(spark, "batch-load")
    t = read_tables(spark, location)
    return loading.load_batch(spark, {n: t[n] for n in DATABASE_TABLES}, out, now)


def sales_mart_build(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Build the sales warehouse: facts by month, and customer versions, products and staff."""
    return mart.build_sales_mart(spark, read_tables(spark, location),
                                 out or run_dir(spark, "sales-mart"))


def _sales_mart_sql() -> str:
    from shopledger.plans.common_sql import LINE_AMOUNTS_CTE
    from shopledger.plans.customers import CUSTOMER_HISTORY_SCD2_SQL
    return f"""
WITH {LINE_AMOUNTS_CTE},
history AS ({CUSTOMER_HISTORY_SCD2_SQL}),
dated AS (
  SELECT o.order_id, COALESCE(MAX(h.version) FILTER (WHERE h.valid_from <= o.order_date),
                              MIN(h.version)) AS customer_version
  FROM purchase_order o LEFT JOIN history h USING (customer_id) GROUP BY 1
)
SELECT l.order_item_id, l.order_id, CAST(o.order_date AS DATE) AS order_day, o.customer_id,
       d.customer_version, o.employee_id, l.product_id, l.quantity, l.net
FROM line_amounts l JOIN purchase_order o USING (order_id) JOIN dated d USING (order_id)"""


SALES_MART_BUILD_SQL = _sales_mart_sql()


def _count_sql(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS report, CAST(COUNT(*) AS BIGINT) AS rows FROM ({sql}) q"


def _sales_export_sql() -> str:
    from shopledger.plans import forecast, sales
    parts = [_count_sql(n, s) for n, s in [
        ("daily_sales", sales.DAILY_SALES_SQL),
        ("product_performance", sales.PRODUCT_PERFORMANCE_SQL),
        ("customer_ltv", sales.CUSTOMER_LTV_SQL),
        ("employee_sales", sales.EMPLOYEE_SALES_SQL),
        ("payment_mix", sales.PAYMENT_MIX_SQL),
        ("status_funnel", sales.STATUS_FUNNEL_SQL),
        ("rfm", sales.RFM_SQL)]]
    for n, s in [("daily_sales_timeseries", forecast.DAILY_SALES_TIMESERIES_SQL),
                 ("daily_sales_forecast_30d", forecast.REVENUE_FORECAST_SQL)]:
        parts.append(_count_sql(n, s) + f" WHERE EXISTS ({sales.DAILY_SALES_SQL})")
    return "\nUNION ALL ".join(parts)


def _trust_export_sql() -> str:
    from shopledger.plans import sales, trust
    return "\nUNION ALL ".join(_count_sql(n, s) for n, s in [
        ("trust_dashboard_summary", trust.TRUST_SUMMARY_SQL),
        ("payment_and_fulfillment_by_order", trust.ORDER_LEDGER_SQL),
        ("order_status_distribution", sales.STATUS_FUNNEL_SQL),
        ("payment_method_mix", sales.PAYMENT_MIX_SQL),
        ("product_price_mismatches", trust.PRICE_MISMATCHES_SQL)])


SALES_REPORTS_EXPORT_SQL = _sales_export_sql()

TRUST_REPORTS_EXPORT_SQL = _trust_export_sql()

RAW_TABLE_INGEST_SQL = "\nUNION ALL ".join(
    f"SELECT '{n}' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows FROM {n}" for n in ALL_TABLES)


def _csv_ledger_sql() -> str:
    from shopledger.plans.common_sql import LEDGER_CTE
    ts = "strftime({c}, '%Y-%m-%d %H:%M:%S.%f')"
    cols = ["CAST(order_id AS VARCHAR) AS order_id",
            ts.format(c="order_date") + " AS order_date",
            ts.format(c="required_date") + " AS required_date",
            ts.format(c="shipped_date") + " AS shipped_date",
            "CAST(late_days AS VARCHAR) AS late_days", "CAST(on_time AS VARCHAR) AS on_time",
            "paid_status", "CAST(order_total AS VARCHAR) AS order_total",
            "CAST(paid_amount AS VARCHAR) AS paid_amount",
            "CAST(has_discount AS VARCHAR) AS has_discount"]
    return "WITH " + LEDGER_CTE + " SELECT " + ", ".join(cols) + " FROM ledger"


CSV_REPORT_WRITE_SQL = _csv_ledger_sql()
