"""Approximate and sampled queries against their error bounds, checked with exact
brute-force versions computed here."""

import math

from pyspark.sql import functions as F

from shopledger.operators import lines as lines_ops
from shopledger.operators import sequences
from shopledger.operators import trust as trust_ops
from shopledger.plans import analytics, trust
from shopledger.sources.tables import read_tables


def test_daily_buyers_within_error(spark, sf001):
    orders = read_tables(spark, sf001)["purchase_order"]
    exact = dict(orders.groupBy(F.to_date("order_date").alias("d"))
                 .agg(F.countDistinct("customer_id")).collect())
    got = analytics.approx_daily_buyers(spark, sf001).collect()
    assert len(got) == len(exact)
    errors = [abs(r.buyers_estimate - exact[r.day]) / exact[r.day] for r in got]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all(r.buyers_estimate <= r.orders * 1.05 for r in got)


def test_percentiles_are_month_values_near_rank(spark, sf001):
    totals = trust.order_reconciliation(spark, sf001).select(
        F.trunc(F.to_date("order_date"), "month").alias("m"),
        F.col("order_total").cast("double").alias("t"))
    by_month = {}
    for r in totals.collect():
        by_month.setdefault(r.m, []).append(r.t)
    for r in analytics.order_total_percentiles(spark, sf001).collect():
        values = sorted(by_month[r.month])
        n = len(values)
        assert r.orders == n
        assert r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, "value is not an order total of the month"
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_heavy_hitters_cover_frequent_products(spark, odd):
    lines = read_tables(spark, odd)["order_line"].dropDuplicates(["order_item_id"])
    total = lines.count()
    exact = dict(lines.groupBy("product_id").count().collect())
    got = {r.product_id: r.estimated_lines
           for r in analytics.heavy_hitter_products(spark, odd).collect()}
    for pid, n in exact.items():
        if n >= 0.01 * total:
            assert pid in got
        if n < 0.005 * total:
            assert pid not in got
    for pid, est in got.items():
        assert abs(est - exact[pid]) <= 0.005 * total


def test_stratified_sample_bounds_and_repeatability(spark, sf001):
    ledger = trust_ops.ledger_rows(*[read_tables(spark, sf001)[n] for n in
                                 ("purchase_order", "order_line", "order_payment")])
    sizes = dict(ledger.groupBy("order_status_id").count().collect())
    status_of = dict(ledger.select("order_id", "order_status_id").collect())
    sample = analytics.stratified_order_sample(spark, sf001, seed=7)
    rows = sample.collect()
    assert sorted(rows) == sorted(analytics.stratified_order_sample(spark, sf001, seed=7)
                                  .collect())
    kept = {}
    for r in rows:
        kept[status_of[r.order_id]] = kept.get(status_of[r.order_id], 0) + 1
    for status, n in sizes.items():
        k = kept.get(status, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
        if n >= 500:
            assert k >= 1
    ids = {r.order_id for r in ledger.select("order_id").collect()}
    assert all(r.order_id in ids for r in rows)


def test_previous_order_with_one_hot_customer(spark):
    # Made-up orders: customer 1 orders many times a day, customer 2 rarely.
    rows = []
    oid = 0
    for day in range(1, 20):
        for hour in (9, 9, 12, 23):
            oid += 1
            rows.append((oid, 1, f"2024-03-{day:02d} {hour:02d}:00:00"))
    rows += [(1000, 2, "2024-01-01 00:00:00"), (1001, 2, "2024-03-05 00:00:00"),
             (1002, 2, "2024-02-04 00:00:00")]
    orders = spark.createDataFrame(rows, "order_id long, customer_id long, d string") \
        .select("order_id", "customer_id", F.to_timestamp_ntz("d").alias("order_date"))
    got = {r.order_id: r.previous_order_id
           for r in sequences.previous_order(orders).collect()}
    expected = {}
    for cust in (1, 2):
        ordered = sorted((r for r in rows if r[1] == cust), key=lambda r: (r[2], r[0]))
        prev = None
        for r in ordered:
            expected[r[0]] = prev
            prev = r[0]
    assert got == expected


def test_sessions_split_exactly_after_thirty_days(spark):
    # Made-up orders: gaps of exactly 30 days stay together, 30 days + 1 s split.
    rows = [(1, 5, "2024-01-01 10:00:00"), (2, 5, "2024-01-31 10:00:00"),
            (3, 5, "2024-03-01 10:00:01"), (4, 5, "2024-03-01 11:00:00")]
    orders = spark.createDataFrame(rows, "order_id long, customer_id long, d string") \
        .select("order_id", "customer_id", F.to_timestamp_ntz("d").alias("order_date"))
    got = sorted((r.orders, str(r.session_start))
                 for r in sequences.customer_buying_sessions(orders).collect())
    assert got == [(2, "2024-01-01 10:00:00"), (2, "2024-03-01 10:00:01")]


def test_late_arrivals_do_not_depend_on_ranges(spark, odd):
    orders = read_tables(spark, odd)["purchase_order"]
    one = sorted(sequences.late_order_arrivals(orders).collect())
    many = sorted(sequences.late_order_arrivals(orders, ranges=50).collect())
    assert one == many and len(one) > 0


def test_copies_of_lines_are_removed_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(lines_ops, "LINES_PER_TASK", 100)
    rows = spark.range(2000).selectExpr("id AS order_item_id", "id % 7 AS order_id")
    found = lines_ops.distinct_lines(rows.unionByName(rows))
    parts = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(parts) == 2000 and max(parts) < 100
