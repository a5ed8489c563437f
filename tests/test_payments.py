"""Refunds and payment-reference checks on hand-built payments. Amounts and
references are made up for the test."""

import datetime as dt
from decimal import Decimal as D

from shopledger.operators.trust import payment_reference_quality, refund_report
from shopledger.schema import spec


def at(month, day, hour=12):
    return dt.datetime(2024, month, day, hour)


def payments(spark, rows):
    return spark.createDataFrame(rows, spec("order_payment").schema)


def test_refunds_per_order_and_method(spark):
    p = payments(spark, [
        (1, 10, 1, D("100.00"), at(1, 5, 23), "A"),
        (2, 10, 1, D("-25.00"), at(1, 6, 1), "B"),   # next calendar day
        (3, 10, 2, D("-5.00"), at(1, 20), "C"),
        (4, 10, 2, D("-5.00"), at(1, 21), "D"),
        (5, 11, 1, D("-9.99"), at(2, 1), None),      # refund without a payment
        (6, 12, 1, D("50.00"), at(2, 1), None),      # no refund: absent
    ])
    got = {(r.order_id, r.payment_method_id): r for r in refund_report(p).collect()}
    assert sorted(got) == [(10, 1), (10, 2), (11, 1)]
    a, b, c = got[(10, 1)], got[(10, 2)], got[(11, 1)]
    assert (a.refunds, a.refunded, a.days_to_refund, a.refunded_share) == (1, D("25.00"), 1, 0.25)
    assert (b.refunds, b.refunded, b.first_refund_at, b.days_to_refund) == (
        2, D("10.00"), at(1, 20), 15)
    assert b.refunded_share == 0.1
    assert (c.refunds, c.first_paid_at, c.days_to_refund, c.refunded_share) == (
        1, None, None, None)


def test_reference_quality_counts(spark):
    p = payments(spark, [
        (1, 1, 1, D("1.00"), at(3, 1), None),
        (2, 1, 1, D("1.00"), at(3, 2), "   "),
        (3, 1, 1, D("1.00"), at(3, 3), " TXN-1"),
        (4, 1, 1, D("1.00"), at(3, 4), "txn-2 "),
        (5, 1, 1, D("1.00"), at(3, 5), "T" * 121),
        (6, 1, 1, D("1.00"), at(3, 6), "TXN-3"),
        (7, 1, 2, D("1.00"), at(4, 1), "TXN-4"),
    ])
    got = sorted(tuple(r) for r in payment_reference_quality(p, 120).collect())
    assert got == [(1, dt.date(2024, 3, 1), 6, 2, 2, 1, 1),
                   (2, dt.date(2024, 4, 1), 1, 0, 0, 0, 0)]
