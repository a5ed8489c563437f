"""Running values of busy accounts, repeated orders, and credits that settle several debts."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopledger.operators import accounts, order_history
from shopledger.operators.lines import order_totals
from shopledger.operators.running import running
from shopledger.schema import spec

START = dt.datetime(2024, 1, 1)


def table(spark, name, rows):
    """Rows given by some of the table's columns; the others are NULL."""
    schema = spec(name).schema
    return spark.createDataFrame([tuple(map(r.get, schema.names)) for r in rows], schema)


def order(i, at, customer=1, **more):
    return {"order_id": i, "customer_id": customer, "order_date": at, "order_status_id": 1,
            "order_method_id": 1, **more}


def line(i, order_id, product=1, price=10):
    return {"order_item_id": i, "order_id": order_id, "product_id": product, "quantity": 1,
            "unit_price_at_sale": Decimal(price), "discount_pct": Decimal(0)}


def payment(i, order_id, amount, at):
    return {"payment_id": i, "order_id": order_id, "payment_method_id": 1,
            "amount": Decimal(amount), "paid_at": at}


@pytest.mark.parametrize("ranges", [1, 7])
@pytest.mark.parametrize("current", [True, False])
def test_running_values_across_ranges(spark, ranges, current):
    random.seed(5)
    rows = [(None if i % 17 == 0 else 1 if i % 3 else i % 50, i,
             random.choice([None, *range(-9, 9)])) for i in range(2000)]
    frame = spark.createDataFrame(rows, "account int, at int, x int")
    found = running(frame, ["account"], ["at"],
                    {"total": (F.sum, "x"), "least": (F.min, "x"), "most": (F.max, "x")},
                    current=current, ranges=ranges).collect()
    seen, want = {}, {}
    for account, at, x in rows:
        before = seen.setdefault(account, [])
        values = [v for v in [*before, *([x] if current else [])] if v is not None]
        want[at] = (sum(values), min(values), max(values)) if values else (None,) * 3
        before.append(x)
    assert len(found) == len(rows)
    assert {r.at: (r.total, r.least, r.most) for r in found} == want


@pytest.mark.parametrize("ranges", [1, 5])
def test_runs_of_repeated_orders(spark, ranges):
    hours = [0, 20, 44, 69, 69, 200]
    orders = [order(i, START + dt.timedelta(hours=h)) for i, h in enumerate(hours, 1)]
    orders += [order(7, START, customer=2), order(8, START + dt.timedelta(hours=1)), order(9, START)]
    lines = [line(i, i) for i in range(1, 8)] + [line(8, 8), line(9, 8)]  # order 9 has no line
    found = order_history.double_entered_orders(
        table(spark, "purchase_order", orders), table(spark, "order_line", lines + lines[:3]),
        ranges=ranges)
    assert sorted((r.order_id, r.first_order_id, r.order_total) for r in found.collect()) == [
        (2, 1, 10), (3, 1, 10), (5, 4, 10)]


def test_contents_ignore_the_order_of_lines(spark):
    orders = [order(i, START + dt.timedelta(minutes=i)) for i in (1, 2, 3)]
    lines = [line(1, 1, 5), line(2, 1, 6), line(3, 1, 6), line(4, 2, 6), line(5, 2, 5), line(6, 2, 6),
             line(7, 3, 5), line(8, 3, 5), line(9, 3, 6)]
    found = order_history.double_entered_orders(table(spark, "purchase_order", orders),
                                                table(spark, "order_line", lines)).collect()
    assert [(r.order_id, r.first_order_id) for r in found] == [(2, 1)]


def test_only_orders_with_others_alike_are_compared(spark, capsys):
    rows = [(1, None, 1), (2, None, 1), (3, 7, 1), (4, 7, 2), (5, 8, None), (6, 8, None), (7, None, None)]
    frame = spark.createDataFrame(rows, "id int, customer int, content int")
    found = order_history.with_others_alike(frame, ["customer", "content"])
    assert found.columns == frame.columns
    assert sorted(r.id for r in found.collect()) == [1, 2, 5, 6]
    found.explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_lines_are_shuffled_once_for_totals_and_contents(spark, capsys):
    orders = table(spark, "purchase_order", [order(1, START), order(2, START, customer=None)])
    lines = table(spark, "order_line", [line(1, 1), line(1, 1), line(2, 1, 5), line(3, 2)])
    found = order_totals(orders, lines, products=F.sum("product_id"))
    found.explain()
    assert capsys.readouterr().out.count("REPARTITION_BY_NUM") == 1
    assert sorted((r.order_id, r.order_total, r.products) for r in found.collect()) == [
        (1, 20, 6), (2, 10, 1)]
    none = order_history.double_entered_orders(orders, lines)
    assert none.collect() == []
    assert order_history.double_entered_orders(orders.limit(0), lines.limit(0)).collect() == []


def test_history_leaves_out_what_came_later(spark):
    day = dt.timedelta(days=1)
    orders = [order(1, START, required_date=START + 2 * day, shipped_date=START + 9 * day),
              order(2, START + day), order(3, START + day), order(4, START + 3 * day)]
    payments = [payment(1, 1, 8, START - day), payment(2, 1, -3, START + 2 * day),
                payment(3, 4, 99, START), payment(4, 2, 5, START + 3 * day)]
    found = order_history.customer_history_at_order(
        table(spark, "purchase_order", orders), table(spark, "order_line", [line(1, 1), line(2, 2)]),
        table(spark, "order_payment", payments)).orderBy("order_id").collect()
    assert [tuple(r)[2:] for r in found] == [
        (0, None, 0, 0, 0, 0), (1, 1, 10, 8, 0, 0), (1, 1, 10, 8, 0, 0), (3, 2, 20, 5, 1, 1)]


def test_credits_settle_the_oldest_debts_first(spark):
    orders = [order(i, START + dt.timedelta(days=i)) for i in range(1, 6)]
    lines = [line(i, i) for i in range(1, 6)]
    payments = [payment(1, 1, 4, START), payment(2, 2, 25, START), payment(3, 4, 13, START)]
    found = accounts.credit_application(
        table(spark, "purchase_order", orders), table(spark, "order_line", lines),
        table(spark, "order_payment", payments))
    # Order 1 owes 6, orders 3 and 5 owe 10 each; order 2 has 15 to give and order 4 has 3.
    assert sorted((r.credit_order_id, r.debt_order_id, r.amount) for r in found.collect()) == [
        (2, 1, 6), (2, 3, 9), (4, 3, 1), (4, 5, 2)]


def test_debts_age_and_end(spark):
    orders = [order(1, dt.datetime(2024, 1, 31)), order(2, dt.datetime(2024, 6, 1))]
    payments = [payment(1, 1, 4, dt.datetime(2023, 12, 1)),
                payment(2, 1, 9, dt.datetime(2024, 5, 31, 23)),
                payment(3, 2, 10, dt.datetime(2024, 7, 1))]
    found = accounts.receivables_aging(
        table(spark, "purchase_order", orders), table(spark, "order_line", [line(1, 1), line(2, 2)]),
        table(spark, "order_payment", payments)).orderBy("month_end").collect()
    assert [(r.month_end.month, *tuple(r)[1:]) for r in found] == [
        (1, 1, 6, 0, 0, 0, 0), (2, 1, 6, 0, 0, 0, 0), (3, 1, 0, 6, 0, 0, 0), (4, 1, 0, 0, 6, 0, 0),
        (5, 0, 0, 0, 0, 0, 3), (6, 1, 10, 0, 0, 0, 3)]
