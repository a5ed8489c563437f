"""Status consistency rules on hand-built orders, each rule hit by exactly the
orders built to break it. Dates and ids are made up for the test."""

import datetime as dt
from decimal import Decimal as D

from shopledger.operators.trust import order_status_consistency
from shopledger.schema import spec


def d(day):
    return dt.datetime(2024, 5, day)


def test_each_rule_flags_its_orders(spark):
    def frame(name, rows):
        return spark.createDataFrame(rows, spec(name).schema)
    statuses = frame("order_status", [(1, " Pending "), (2, "PAID"), (3, "shipped"),
                                      (4, "Cancelled")])
    orders = frame("purchase_order", [
        # order_id, customer, employee, status, method, address, ordered, required, shipped
        (1, 1, None, 1, 1, None, d(10), d(12), None),    # consistent pending order
        (2, 1, None, 1, 1, None, d(10), d(12), d(11)),   # shipped while pending
        (3, 1, None, 3, 1, None, d(10), d(12), None),    # shipped, no date
        (4, 1, None, 3, 1, None, d(10), d(12), d(9)),    # shipped before ordered
        (5, 1, None, 4, 1, None, d(10), d(8), None),     # required before ordered
        (6, 1, None, 3, 1, None, d(10), None, d(11)),    # shipped, no lines
        (7, 1, None, 2, 1, None, d(10), None, None),     # paid, no payment
        (8, 1, None, 9, 1, None, d(10), None, None),     # unknown status
        (9, 1, None, 2, 1, None, d(10), d(12), d(11)),   # paid and shipped: open + dated
    ])
    lines = frame("order_line", [(i, o, 1, 1, D("1.00"), D("0.00"))
                                 for i, o in enumerate([1, 2, 3, 4, 4, 5, 7, 8, 9], 1)])
    payments = frame("order_payment", [(1, 9, 1, D("1.00"), d(10), None)])
    got = sorted((r.order_id, r.rule) for r in order_status_consistency(
        orders, statuses, lines, payments).collect())
    assert got == [
        (2, "shipped_while_open"),
        (3, "shipped_without_date"),
        (4, "shipped_before_ordered"),
        (5, "required_before_ordered"),
        (6, "shipped_without_lines"),
        (7, "paid_without_payment"),
        (8, "unknown_status"),
        (9, "shipped_while_open"),
    ]
