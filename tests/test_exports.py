"""The export jobs, which write their reports as concurrent Spark jobs, still
write every report, in order, with the rows of the matching standalone query."""

from pyspark.sql import functions as F

from shopledger.plans import forecast, jobs, sales, trust
from shopledger.sources.files import CSV_READ_OPTIONS


def test_sales_export_matches_standalone_queries(spark, sf001, scratch):
    summary = [tuple(r) for r in jobs.sales_reports_export(spark, sf001, scratch).collect()]
    assert [name for name, _ in summary] == [
        "daily_sales", "product_performance", "customer_ltv", "employee_sales",
        "payment_mix", "status_funnel", "rfm", "daily_sales_timeseries",
        "daily_sales_forecast_30d"]
    standalone = {
        "daily_sales": sales.daily_sales, "product_performance": sales.product_performance,
        "customer_ltv": sales.customer_ltv, "employee_sales": sales.employee_sales,
        "payment_mix": sales.payment_mix, "status_funnel": sales.status_funnel,
        "rfm": sales.rfm, "daily_sales_timeseries": forecast.daily_sales_timeseries,
        "daily_sales_forecast_30d": forecast.revenue_forecast}
    for name, rows in summary:
        want = standalone[name](spark, sf001)
        found = (spark.read.options(**CSV_READ_OPTIONS).schema(want.schema)
                 .csv(f"{scratch}/{name}"))
        assert found.count() == rows == want.count(), name
        # Doubles are summed in another order each time.
        rounded = [F.round(c, 4).alias(c) if t == "double" else F.col(f"`{c}`")
                   for c, t in want.dtypes]
        assert found.select(*rounded).exceptAll(want.select(*rounded)).count() == 0, name


def test_trust_export_counts(spark, sf001, scratch):
    summary = dict(tuple(r) for r in jobs.trust_reports_export(spark, sf001, scratch).collect())
    assert summary["trust_dashboard_summary"] == 13
    assert summary["payment_and_fulfillment_by_order"] == trust.order_ledger(spark, sf001).count()
    assert summary["product_price_mismatches"] == trust.price_mismatches(spark, sf001).count()
    for name, rows in summary.items():
        assert spark.read.option("header", "true").csv(
            f"{scratch}/trust/{name}").count() == rows, name
