"""A hand-checkable table set with the boundary cases of the reports; expected
values are worked out by hand from the definitions. All names, emails and
amounts are made up for the test."""

import datetime as dt
from decimal import Decimal as D

import pytest

from shopledger.operators import sales, trust
from shopledger.schema import spec


def ts(day, h=0, m=0, s=0, us=0):
    return dt.datetime(2024, 3, day, h, m, s, us)


@pytest.fixture(scope="module")
def t(spark):
    def frame(name, rows):
        return spark.createDataFrame(rows, spec(name).schema)
    customers = frame("shopper", [
        (1, "Ada", "Quill", "ada@example.com", None, ts(1)),
        (2, "Ben", "Rook", "ben.example.com", None, ts(1)),
        (3, "Cy", "Moss", "", None, ts(1)),
        (4, "Di", "Fern", "@", None, ts(1))])
    staff = frame("staff_member", [(i, f"E{i}", "S", f"e{i}@example.com", "CSR", True)
                                   for i in (1, 2, 3)])
    products = frame("catalog_product", [
        (1, "SKU-1", "One", D("10.00"), True, ts(1)),
        (2, "SKU-2", "Two", D("100.00"), True, ts(1)),
        (3, "SKU-3", "Three", D("5.00"), True, ts(1))])
    statuses = frame("order_status", [(1, "Pending"), (2, "Paid"), (3, "Shipped"),
                                      (4, "Cancelled"), (5, "Refunded")])
    methods = frame("payment_method", [(1, "Cash"), (2, "Card"), (3, "ACH"), (4, "Gift Card")])
    orders = frame("purchase_order", [
        (1, 1, 1, 3, 1, None, ts(1, 9), ts(5, 12), ts(5, 11)),
        (2, 1, 1, 3, 1, None, ts(1, 23, 59, 59, 999999), ts(5, 12), ts(5, 12)),
        (3, 2, 2, 3, 1, None, ts(3, 10), ts(5, 23), ts(6, 1)),
        (4, 2, None, 1, 1, None, ts(4, 10), ts(10), None),
        (5, 4, 2, 5, 1, None, ts(9, 10), None, ts(10, 10)),
        (6, 4, None, 4, 1, None, ts(12, 10), None, None)])
    lines = frame("order_line", [
        (11, 1, 2, 1, D("100.00"), D("0")),
        (21, 2, 1, 10, D("10.00"), D("0")),
        (31, 3, 2, 1, D("100.01"), D("0")),
        (32, 3, 1, 5, D("10.02"), D("20")),
        (41, 4, 1, 3, D("9.99"), D("12.35")),
        (51, 5, 1, 1, D("8.00"), D("0")),
        (51, 5, 1, 1, D("8.00"), D("0"))])
    payments = frame("order_payment", [
        (1, 1, 2, D("100.10"), ts(2), None),
        (2, 2, 1, D("50.00"), ts(2), None),
        (3, 2, 2, D("49.90"), ts(2), None),
        (4, 3, 3, D("70.00"), ts(4), None),
        (5, 5, 2, D("8.00"), ts(9, 12), None),
        (6, 6, 1, D("5.00"), ts(12, 12), None)])
    return dict(customers=customers, staff=staff, products=products, statuses=statuses,
                methods=methods, orders=orders, lines=lines, payments=payments)


def test_order_ledger(t):
    got = {r.order_id: (float(r.order_total), float(r.paid_amount), r.paid_status, r.on_time,
                        r.late_days, r.has_discount)
           for r in trust.order_ledger(t["orders"], t["lines"], t["payments"]).collect()}
    assert got == {
        1: (100.0, 100.10, "overpaid", 1, -1, 0),
        2: (100.0, 99.90, "paid", 1, 0, 0),
        3: (140.09, 70.0, "partial", 0, 0, 1),
        4: (26.268705, 0.0, "unpaid", 0, None, 1),
        5: (8.0, 8.0, "paid", 0, None, 0)}


def test_sales_reports(t):
    daily = [(r.day.day, r.revenue) for r in sales.daily_sales(t["orders"], t["lines"]).collect()]
    assert daily == [(1, D("200")), (3, D("140.09")), (4, D("26.268705")), (9, D("8"))]
    perf = [(r.product_id, r.qty_sold, r.revenue) for r in
            sales.product_performance(t["lines"], t["products"], t["orders"]).collect()]
    assert perf == [(2, 2, D("200.01")), (1, 19, D("174.348705"))]
    ltv = [(r.customer_id, r.orders_count, r.revenue) for r in
           sales.customer_ltv(t["customers"], t["orders"], t["lines"]).collect()]
    assert ltv == [(1, 2, D("200")), (2, 2, D("166.358705")), (4, 1, D("8"))]
    emp = [(r.employee_id, r.orders_count, r.revenue) for r in
           sales.employee_sales(t["staff"], t["orders"], t["lines"]).collect()]
    assert emp == [(1, 2, D("200")), (2, 2, D("148.09"))]
    mix = [(r.method_name, r.amount) for r in sales.payment_mix(t["payments"], t["methods"]).collect()]
    assert mix == [("Card", D("158.00")), ("ACH", D("70.00")), ("Cash", D("55.00"))]
    funnel = [(r.status_name, r.orders_count) for r in
              sales.status_funnel(t["orders"], t["statuses"]).collect()]
    assert funnel == [("Shipped", 3), ("Cancelled", 1), ("Pending", 1), ("Refunded", 1)]
    rfm = {r.customer_id: (r.recency, r.frequency, r.monetary) for r in
           sales.rfm(t["customers"], t["orders"], t["lines"], dt.date(2024, 3, 15)).collect()}
    assert rfm == {1: (14, 2, D("200")), 2: (11, 2, D("166.358705")), 4: (6, 1, D("8"))}


def test_item_stats_and_mismatches(t):
    s = trust.item_stats(t["lines"]).first()
    assert (s.item_count, s.gross_amount, s.discounted_amount, s.high_discount_items) == \
        (6, D("388.08"), D("13.721295"), 1)
    assert s.avg_item_discount == pytest.approx(5.391667, abs=1e-6)
    mm = sorted((r.order_id, r.product_id, r.diff) for r in
                trust.price_mismatches(t["lines"], t["products"]).collect())
    assert mm == [(3, 1, D("0.02")), (5, 1, D("2.00"))]


def test_trust_summary(t):
    rows = trust.trust_summary(t["orders"], t["lines"], t["payments"], t["customers"]).collect()
    assert [r.metric for r in rows] == trust.TRUST_METRICS
    expected = [5, 0.5, 0.8, 0.4, 0.2, 0.2, 1, 0.4, 0.035357, 0.666667, 4, 2, 0.5]
    for r, e in zip(rows, expected):
        assert r.value == pytest.approx(e, abs=1e-6), r.metric


def test_trust_summary_on_empty_tables(t):
    empty = {k: v.limit(0) for k, v in t.items()}
    rows = trust.trust_summary(empty["orders"], empty["lines"], empty["payments"],
                               empty["customers"]).collect()
    assert len(rows) == 13
    counts = {"total_orders", "overpaid_orders", "total_customers", "invalid_email_count"}
    for r in rows:
        assert r.value == (0.0 if r.metric in counts else None), r.metric


def test_fully_discounted_unpaid_order_is_overpaid(spark, t):
    lines = spark.createDataFrame([(91, 4, 1, 2, D("10.00"), D("100"))], spec("order_line").schema)
    status = trust.paid_status(t["orders"], lines, t["payments"].limit(0)).first()
    assert (status.order_total, status.paid_status) == (D("0"), "overpaid")


def test_late_days_floor_and_on_time(spark):
    rows = [(1, ts(5, 11), ts(5, 12)), (2, ts(6, 1), ts(5, 23)), (3, ts(5, 12), ts(5, 12)),
            (4, ts(7, 12), ts(5, 12, 0, 0, 1))]
    df = spark.createDataFrame(rows, "order_id long, shipped_date timestamp_ntz, "
                                     "required_date timestamp_ntz")
    got = {r.order_id: (r.late_days, r.on_time) for r in trust.with_timeliness(df).collect()}
    assert got == {1: (-1, 1), 2: (0, 0), 3: (0, 1), 4: (1, 0)}
