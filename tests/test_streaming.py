"""Streams fed in several files and restarted midway end where the batch jobs do.

The source files are slices of the given tables written here, some repeating
rows of earlier slices (a re-delivery) and some out of sequence order.
"""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shopledger.operators import customers as customer_ops
from shopledger.operators import sales as sales_ops
from shopledger.operators import trust as trust_ops
from shopledger.sources.tables import read_tables
from shopledger.plans import streams
from shopledger.streaming import alerts, customers, payments, sales

NOW = dt.datetime(2025, 1, 1)


def _slices(location, table, parts, src, reverse=False, redeliver=True):
    """Write ``table`` as ``parts`` files; the last also repeats the first 50 rows."""
    data = pq.read_table(os.path.join(location, f"{table}.parquet"))
    if reverse:
        data = data.take(list(range(data.num_rows - 1, -1, -1)))
    n = data.num_rows
    files = []
    for i in range(parts):
        chunk = data.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        if redeliver and i == parts - 1:
            chunk = pa.concat_tables([chunk, data.slice(0, 50)])
        files.append((os.path.join(src, f"part-{i:03d}.parquet"), chunk))
    return files


def _run_in_two_phases(files, run):
    half = len(files) // 2
    for path, chunk in files[:half]:
        pq.write_table(chunk, path)
    run()
    for path, chunk in files[half:]:
        pq.write_table(chunk, path)
    run()


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_payment_ingest_survives_restart(spark, sf001, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    files = _slices(sf001, "order_payment", 4, src)
    table, ck = f"{scratch}/table", f"{scratch}/ck"
    _run_in_two_phases(files, lambda: payments.ingest_payments(spark, src, table, ck, 1))
    expected = read_tables(spark, sf001)["order_payment"]
    assert _same(spark.read.parquet(table).select(*expected.columns), expected)


def test_payment_totals_and_windows_survive_restart(spark, sf001, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    files = _slices(sf001, "order_payment", 4, src)
    totals, windows = f"{scratch}/totals", f"{scratch}/windows"

    def run():
        payments.stream_payment_totals(spark, src, totals, f"{scratch}/ck1", 1)
        payments.stream_hourly_windows(spark, src, windows, f"{scratch}/ck2", 1)
    _run_in_two_phases(files, run)
    p = read_tables(spark, sf001)["order_payment"]
    assert _same(payments.payment_totals(spark, totals), trust_ops.order_payments(p))
    expected = (p.groupBy(F.date_trunc("hour", "paid_at").alias("window_start"),
                          "payment_method_id")
                .agg(F.count(F.lit(1)).alias("payments"),
                     F.sum("amount").cast("decimal(20,2)").alias("amount")))
    assert _same(payments.hourly_windows(spark, windows, f"{scratch}/ck2"), expected)
    # Written once each, and only when the watermark has passed them.
    written = spark.read.parquet(windows)
    last = p.agg(F.max("paid_at")).first()[0]
    assert _same(written, expected.where(
        F.col("window_start") <= F.lit(last - dt.timedelta(hours=2)).cast("timestamp_ntz")))


def test_daily_sales_stream_survives_restart(spark, sf001, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    files = _slices(sf001, "order_line", 4, src)
    t = read_tables(spark, sf001)
    result = f"{scratch}/daily"
    _run_in_two_phases(files, lambda: sales.stream_daily_sales(
        spark, src, t["purchase_order"], result, f"{scratch}/ck", 1))
    expected = sales_ops.daily_sales(t["purchase_order"], t["order_line"])
    assert _same(sales.daily_sales(spark, result), expected)


def test_customer_change_stream_matches_batch_out_of_order(spark, sf001, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    files = _slices(sf001, "shopper_change", 4, src, reverse=True)
    t = read_tables(spark, sf001)
    state = f"{scratch}/state"
    _run_in_two_phases(files, lambda: customers.stream_customer_changes(
        spark, src, t["shopper"], state, f"{scratch}/ck", NOW, 1))
    got = customers.current_customers(spark, t["shopper"], state)
    expected, _ = customer_ops.customer_change_apply(t["shopper"], t["shopper_change"], NOW)
    top = t["shopper"].agg(F.max("customer_id")).first()[0]
    old = F.col("customer_id") <= top
    assert _same(got.where(old), expected.where(old))
    by_email = [c for c in expected.columns if c != "customer_id"]
    assert _same(got.where(~old).select(*by_email), expected.where(~old).select(*by_email))
    ids = [r.customer_id for r in got.where(~old).collect()]
    assert len(ids) == len(set(ids))


def test_unpaid_orders_whatever_the_arrival(spark, sf001, scratch):
    """Each order's rows arrive before or after its payments, in several batches and two runs."""
    t = read_tables(spark, sf001)
    expected = streams.unpaid_order_alert_stream(spark, sf001)
    assert 0 < expected.count() < t["purchase_order"].count()
    for orders_last in (False, True):
        work = f"{scratch}/{orders_last}"
        folders = [f"{work}/orders", f"{work}/payments"]
        for folder in folders:
            os.makedirs(folder)
        files = [_slices(sf001, "purchase_order", 4, folders[0], reverse=orders_last),
                 _slices(sf001, "order_payment", 4, folders[1], reverse=not orders_last)]
        order = [*files[1], *files[0]] if orders_last else [*files[0][:3], *files[1], files[0][3]]
        _run_in_two_phases(order, lambda: alerts.stream_unpaid_orders(
            spark, *folders, f"{work}/table", f"{work}/ck", max_files_per_trigger=1))
        assert _same(alerts.unpaid_orders(spark, f"{work}/table"), expected)
        # An alert is raised again only if it was withdrawn in between.
        log = spark.read.parquet(f"{work}/table/alerts").groupBy("order_id").agg(
            F.sum(F.when(F.col("open"), 1).otherwise(-1)).alias("n"))
        assert {r.n for r in log.collect()} <= {0, 1}


def test_customer_changes_are_judged_once_a_batch(spark, sf0001, scratch):
    """Rejects, winners and patches come from the same judged changes, so one batch reads the
    customer table a few times, not once for each of its results."""
    t = read_tables(spark, sf0001)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    stored = t["shopper"].mapInArrow(counted, t["shopper"].schema)
    customers.stream_customer_changes(spark, f"{sf0001}/shopper_change.parquet*", stored,
                                      f"{scratch}/state", f"{scratch}/checkpoint", NOW)
    assert 0 < read.value <= 6 * t["shopper"].count()
