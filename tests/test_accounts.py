"""Statements: one account that holds most entries, and entries that tie."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from shopledger.operators.accounts import with_balance
from shopledger.plans import accounts, sales, trust
from shopledger.sources.tables import read_tables


def test_busy_account_and_ties(spark):
    random.seed(4)
    start = dt.datetime(2024, 1, 1)
    rows = [(1 if i % 10 else i, start + dt.timedelta(hours=random.randrange(24 * 20)),
             random.choice(["order", "payment"]), i, Decimal(random.randrange(-900, 900)) / 7)
            for i in range(3000)]
    frame = spark.createDataFrame(
        rows, "customer_id bigint, entry_at timestamp_ntz, kind string, entry_id bigint, "
              "amount decimal(38,6)")
    want, balance = {}, {}
    for r in sorted(frame.collect(), key=lambda r: tuple(r)[:4]):
        balance[r.customer_id] = balance.get(r.customer_id, 0) + r.amount
        want[r.entry_id] = balance[r.customer_id]
    assert {r.entry_id: r.balance for r in with_balance(frame).collect()} == want


def test_last_balance_is_what_orders_still_owe(spark, sf001):
    latest = {r.customer_id: r.b for r in accounts.customer_statement(spark, sf001).groupBy(
        "customer_id").agg(F.max_by("balance", F.struct("entry_at", "kind", "entry_id"))
                           .alias("b")).collect()}
    orders = read_tables(spark, sf001)["purchase_order"].select("order_id", "customer_id")
    owed = (orders.join(sales.order_totals(spark, sf001).select("order_id", "order_total"),
                        "order_id", "left")
            .join(trust.order_payments(spark, sf001), "order_id", "left")
            .where("order_total is not null or paid_amount is not null")
            .groupBy("customer_id").agg(F.sum(F.coalesce("order_total", F.lit(0))).alias("charged"),
                                        F.sum(F.coalesce("paid_amount", F.lit(0))).alias("paid")))
    assert latest == {r.customer_id: r.charged - r.paid for r in owed.collect()}
