"""Customer accounts: statements, what was owed at month ends, and credits set against debts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions import money
from shopledger.functions.dates import day_of, month_of
from shopledger.operators.lines import order_totals
from shopledger.operators.running import running
from shopledger.operators.trust import order_reconciliation, paid_status_of, with_paid_status

# Days from which the second, third and last age group of a debt begin.
AGES = (31, 61, 91)
AGING_COLUMNS = ["due_0_30", "due_31_60", "due_61_90", "due_over_90", "overpaid"]


def account_entries(orders: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """``customer_id, entry_at, kind, entry_id, amount``: each order with lines at its total, and
    each payment of a known order, negated, so that a refund raises what is owed."""
    charged = order_totals(orders, lines).select(
        "customer_id", F.col("order_date").alias("entry_at"), F.lit("order").alias("kind"),
        F.col("order_id").alias("entry_id"), F.col("order_total").alias("amount"))
    paid = payments.join(orders.select("order_id", "customer_id"), "order_id").select(
        "customer_id", F.col("paid_at").alias("entry_at"), F.lit("payment").alias("kind"),
        F.col("payment_id").alias("entry_id"), (-F.col("amount")).cast(money.AMOUNT6)
        .alias("amount"))
    return charged.unionByName(paid)


def with_balance(entries: DataFrame) -> DataFrame:
    """Add ``balance``: the exact sum of the account's amounts up to and including each entry.

    Entries run by time, then orders before payments, then id. One account may hold a large
    part of all entries, so sums run within each of its days, and every day starts from
    the balance of the days before it. That needs one row per account and day.
    """
    key = ["customer_id", "day"]
    dated = entries.withColumn("day", day_of("entry_at"))
    days = dated.groupBy(*key).agg(money.exact_sum("amount").alias("of_day"))
    earlier = (Window.partitionBy("customer_id").orderBy("day")
               .rowsBetween(Window.unboundedPreceding, -1))
    opening = days.select(*key, F.coalesce(F.sum("of_day").over(earlier), money.zero6())
                          .alias("opening"))
    within = (Window.partitionBy(*key).orderBy("entry_at", "kind", "entry_id")
              .rowsBetween(Window.unboundedPreceding, 0))
    return (dated.withColumn("running", F.sum("amount").over(within)).join(opening, key)
            .select(*entries.columns, (F.col("opening") + F.col("running")).cast(money.AMOUNT6)
                    .alias("balance")))


def customer_statement(orders: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """The statement of every account that has an order, whether or not its customer is known."""
    return with_balance(account_entries(orders, lines, payments))


def credit_application(orders: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """``customer_id, credit_order_id, debt_order_id, amount``: overpaid orders settle the same
    customer's open orders, both oldest first.

    A customer's credits laid end to end, and likewise the debts, cover stretches of one line. Every
    end of a stretch closes one payment: from the credit that covers it to the debt that covers
    it. So the work grows with the orders, not with pairs of them.
    """
    gap = F.col("order_total") - F.col("paid_amount")
    entries = (with_paid_status(order_reconciliation(orders, lines, payments))
               .withColumn("credit", F.col("paid_status") == "overpaid")
               .where("paid_status <> 'paid'")
               .select("customer_id", "credit", "order_date", "order_id",
                       F.when(F.col("credit"), -gap).otherwise(gap).cast(money.AMOUNT6)
                       .alias("amount")).where("amount > 0"))
    stretch = F.struct("end", (F.col("end") - F.col("amount")).alias("start"), "order_id")
    ends = (running(entries, ["customer_id", "credit"], ["order_date", "order_id"],
                    {"end": (F.sum, "amount")})
            .groupBy("customer_id", "end")
            .agg(F.max(F.when(F.col("credit"), stretch)).alias("credit"),
                 F.max(F.when(~F.col("credit"), stretch)).alias("debt"))
            .withColumn("from_last", -F.col("end")))
    # The stretch that covers an end is the first to end there or later.
    covered = running(ends, ["customer_id"], ["from_last"],
                      {"giver": (F.min, "credit"), "taker": (F.min, "debt")})
    return (covered.where("giver is not null and taker is not null")
            .select("customer_id", F.col("giver.order_id").alias("credit_order_id"),
                    F.col("taker.order_id").alias("debt_order_id"),
                    (F.col("end") - F.greatest("giver.start", "taker.start"))
                    .cast(money.AMOUNT6).alias("amount")))


def receivables_aging(orders: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """What was owed at each month end, by the age of the order, and what was overpaid.

    An order's balance changes only in months with a payment, and its age group three times. Each
    such change is one amount added to a month and taken from a later one, so the months are running
    sums over one small table, and no order is repeated for every month.
    """
    totals = order_totals(orders, lines).select(
        "order_id", day_of("order_date").alias("day"), "order_total")
    paid = (payments.groupBy("order_id", month_of("paid_at").alias("paid_in"))
            .agg(F.sum("amount").cast(money.PAID).alias("paid")))
    first = totals.select("*", month_of("day").alias("month"), money.zero_paid().alias("paid"))
    # A payment made before the order counts from the order's month on.
    later = totals.join(paid, "order_id").select(
        *totals.columns, F.greatest(month_of("day"), "paid_in").alias("month"), "paid")
    by_month = Window.partitionBy("order_id").orderBy("month")
    states = (first.unionByName(later).groupBy("order_id", "day", "order_total", "month")
              .agg(F.sum("paid").alias("paid"))
              .withColumn("paid", F.sum("paid").over(by_month).cast(money.PAID))
              .withColumn("until", F.lead("month").over(by_month))
              .withColumn("status", paid_status_of(F.col("order_total"), F.col("paid")))
              .where("status <> 'paid'")
              .withColumn("owed", (F.col("order_total") - F.col("paid")).cast(money.AMOUNT6)))

    starts = [month_of("day"), *(month_of(F.date_add("day", n)) for n in AGES)]
    stops = [*starts[1:], F.lit(None).cast("date")]
    owed = F.array(*[F.struct(F.lit(name).alias("part"), F.greatest("month", start).alias("start"),
                              F.least("until", stop).alias("stop"), F.col("owed").alias("amount"))
                     for name, start, stop in zip(AGING_COLUMNS, starts, stops, strict=False)])
    overpaid = F.array(F.struct(F.lit("overpaid").alias("part"), F.col("month").alias("start"),
                                F.col("until").alias("stop"),
                                (-F.col("owed")).cast(money.AMOUNT6).alias("amount")))
    spans = (states.select(F.inline(F.when(F.col("status") == "overpaid", overpaid).otherwise(owed)))
             .where("stop is null or start < stop"))
    changes = spans.select("part", F.inline(F.array(
        F.struct(F.col("start").alias("month"), F.lit(1).alias("n"), "amount"),
        F.struct(F.col("stop").alias("month"), F.lit(-1).alias("n"),
                 (-F.col("amount")).cast(money.AMOUNT6).alias("amount"))))).where("month is not null")
    per_month = changes.groupBy("month").agg(
        F.sum(F.when(F.col("part") != "overpaid", F.col("n"))).alias("open_orders"),
        *[F.sum(F.when(F.col("part") == name, F.col("amount"))).alias(name)
          for name in AGING_COLUMNS])
    months = totals.agg(F.min(month_of("day")).alias("a"), F.max(month_of("day")).alias("b")).select(
        F.explode(F.sequence("a", "b", F.expr("interval 1 month"))).alias("month"))
    # One row per calendar month: small enough for one window.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.join(per_month, "month", "left").select(
        F.last_day("month").alias("month_end"),
        F.coalesce(F.sum("open_orders").over(so_far), F.lit(0)).cast("bigint").alias("open_orders"),
        *[F.coalesce(F.sum(name).over(so_far), money.zero6()).cast(money.AMOUNT6).alias(name)
          for name in AGING_COLUMNS])
