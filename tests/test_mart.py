"""The sales warehouse: which customer version an order gets, and building it again."""

import datetime as dt
import glob

from pyspark.sql import functions as F

from shopledger.operators.mart import version_ranges
from shopledger.plans import jobs, sales


def test_every_moment_has_the_highest_version_in_force(spark):
    """Made up for the test: versions that begin at the same time or before earlier ones."""
    day = dt.datetime(2024, 1, 1)
    starts = {1: [5], 2: [9, 3, 3, 7], 3: [1, 8, 4, 6, 6, 2, 9]}
    history = spark.createDataFrame(
        [(c, v, day + dt.timedelta(days=s)) for c, days in starts.items()
         for v, s in enumerate(days, 1)], "customer_id long, version int, valid_from timestamp_ntz")
    for at_once in (1, 2, 4096):
        ranges = version_ranges(history, at_once).collect()
        for customer, days in starts.items():
            for s in range(12):
                now = day + dt.timedelta(days=s)
                found = [r.version for r in ranges if r.customer_id == customer
                         and (r.since is None or r.since <= now)
                         and (r.until is None or now < r.until)]
                assert found == [max((v for v, x in enumerate(days, 1) if x <= s), default=1)]


def test_building_again_gives_the_same_tables(spark, sf001, scratch):
    first = jobs.sales_mart_build(spark, sf001, scratch)
    rows = first.collect()
    daily = first.groupBy(F.col("order_day").alias("day")).agg(
        F.sum("net").cast("decimal(38,6)").alias("revenue"))
    assert daily.exceptAll(sales.daily_sales(spark, sf001)).count() == 0
    versions = spark.read.parquet(f"{scratch}/dim_customer").select(
        "customer_id", F.col("version").alias("customer_version"))
    named = first.where("customer_version is not null")
    assert named.join(versions, ["customer_id", "customer_version"], "left_anti").count() == 0
    months = glob.glob(f"{scratch}/fact_sales/order_month=*")
    assert len(months) == first.select(F.trunc("order_day", "month")).distinct().count()
    assert sorted(map(tuple, jobs.sales_mart_build(spark, sf001, scratch).collect())
                  , key=lambda r: r[0]) == sorted(map(tuple, rows), key=lambda r: r[0])
