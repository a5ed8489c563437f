"""Payment and shipment reconciliation per order, and the data-trust KPIs.

Items and payments are aggregated per order separately and then joined, so
neither sum multiplies the other. Per-order rows stay distributed; the KPIs are
one fused global aggregate per source table, reshaped to metric rows without any
cartesian join.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions import money
from shopledger.functions.dates import floor_days_between, month_of
from shopledger.functions.ratios import count_where, ratio
from shopledger.functions.text import invalid_email
from shopledger.operators.lines import line_amounts, order_totals, per_order_lines

# Payment classification bounds, as shares of the order total.
OVERPAID_AT = 1.001
PAID_AT = 0.999
# A line counts as highly discounted from this percentage on.
HIGH_DISCOUNT_PCT = 20
# Largest sale-price deviation from the list price that is not a mismatch.
PRICE_TOLERANCE = Decimal("0.01")

LEDGER_COLUMNS = ["order_id", "order_date", "required_date", "shipped_date", "late_days",
                  "on_time", "paid_status", "order_total", "paid_amount", "has_discount"]


def order_payments(payments: DataFrame) -> DataFrame:
    """``order_id, paid_amount, first_paid_at`` per order id found in payments."""
    return (payments.groupBy("order_id")
            .agg(F.sum("amount").cast(money.PAID).alias("paid_amount"),
                 F.min("paid_at").alias("first_paid_at")))


def order_reconciliation(orders: DataFrame, lines: DataFrame,
                         payments: DataFrame) -> DataFrame:
    """Order totals with what was paid; 0 and NULL for an order without payments."""
    paid = order_payments(payments)
    return (order_totals(orders, lines)
            .join(paid, "order_id", "left")
            .withColumn("paid_amount", F.coalesce("paid_amount", money.zero_paid())))


def _on_time(shipped: Column, required: Column) -> Column:
    both = shipped.isNotNull() & required.isNotNull()
    return F.when(both & (shipped <= required), 1).otherwise(0).cast("int")


def _late_days(shipped: Column, required: Column) -> Column:
    both = shipped.isNotNull() & required.isNotNull()
    return F.when(both, floor_days_between(required, shipped))


def with_timeliness(orders: DataFrame) -> DataFrame:
    """Adds ``is_shipped, has_required, on_time, late_days``.

    ``late_days`` floors the signed difference: one hour early is -1, two hours
    late is 0 (and not on time).
    """
    s, r = F.col("shipped_date"), F.col("required_date")
    return orders.withColumns({
        "is_shipped": s.isNotNull(),
        "has_required": r.isNotNull(),
        "on_time": _on_time(s, r),
        "late_days": _late_days(s, r),
    })


def shipment_timeliness(orders: DataFrame, lines: DataFrame) -> DataFrame:
    return (with_timeliness(order_totals(orders, lines))
            .select("order_id", "is_shipped", "has_required", "on_time", "late_days"))


def paid_status_of(total: Column, paid: Column) -> Column:
    """First match wins, compared as doubles: overpaid, paid, partial, unpaid."""
    t, p = total.cast("double"), paid.cast("double")
    return (F.when(p >= t * F.lit(OVERPAID_AT), "overpaid")
            .when(p >= t * F.lit(PAID_AT), "paid")
            .when(p > 0, "partial")
            .otherwise("unpaid"))


def with_paid_status(recon: DataFrame) -> DataFrame:
    return recon.withColumn("paid_status",
                            paid_status_of(F.col("order_total"), F.col("paid_amount")))


def paid_status(orders: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    return (with_paid_status(order_reconciliation(orders, lines, payments))
            .select("order_id", "order_total", "paid_amount", "paid_status"))


def ledger_rows(orders: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Reconciliation plus timeliness and payment class, all columns kept."""
    return with_paid_status(with_timeliness(order_reconciliation(orders, lines, payments)))


def order_ledger(orders: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """The published per-order payment and fulfilment report."""
    return ledger_rows(orders, lines, payments).select(*LEDGER_COLUMNS)


def item_stats(lines: DataFrame) -> DataFrame:
    """One row over all distinct lines: count, gross, discount given, mean
    discount percentage (unweighted, NULL on no lines) and high-discount lines."""
    la = line_amounts(lines)
    return la.agg(
        F.count(F.lit(1)).alias("item_count"),
        F.coalesce(money.exact_sum("gross"), money.zero6()).alias("gross_amount"),
        F.coalesce(money.exact_sum("discount"), money.zero6()).alias("discounted_amount"),
        ratio(F.sum("discount_pct"), F.count(F.lit(1))).alias("avg_item_discount"),
        count_where(F.col("discount_pct") >= HIGH_DISCOUNT_PCT).alias("high_discount_items"))


def _priced_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    diff = F.abs(F.col("unit_price_at_sale") - F.col("unit_price")).cast(money.PRICE_DIFF)
    return (line_amounts(lines)
            .select("order_item_id", "order_id", "product_id", "unit_price_at_sale")
            .join(products.select("product_id", "unit_price"), "product_id", "inner")
            .withColumn("diff", diff))


def price_mismatches(lines: DataFrame, products: DataFrame,
                     tolerance: Decimal = PRICE_TOLERANCE) -> DataFrame:
    """Lines sold more than ``tolerance`` away from the current list price,
    compared exactly in decimals."""
    return (_priced_lines(lines, products)
            .where(F.col("diff") > F.lit(tolerance))
            .select("order_item_id", "order_id", "product_id", "unit_price_at_sale",
                    "unit_price", "diff"))


def product_price_drift(lines: DataFrame, products: DataFrame,
                        tolerance: Decimal = PRICE_TOLERANCE) -> DataFrame:
    """Per product with a mismatch: all lines, mismatched lines, largest diff, share."""
    # Lines are counted per product and sale price before they meet the catalog, so a
    # product on a large share of all lines is a few rows in the join.
    diff = F.abs(F.col("unit_price_at_sale") - F.col("unit_price")).cast(money.PRICE_DIFF)
    off = F.col("diff") > F.lit(tolerance)
    per_product = (line_amounts(lines)
                   .groupBy("product_id", "unit_price_at_sale").agg(F.count(F.lit(1)).alias("_n"))
                   .join(products.select("product_id", "unit_price"), "product_id")
                   .withColumn("diff", diff)
                   .groupBy("product_id")
                   .agg(F.sum("_n").alias("lines"),
                        F.sum(F.when(off, F.col("_n")).otherwise(0)).alias("mismatched_lines"),
                        F.max(F.when(off, F.col("diff"))).alias("max_diff")))
    return (per_product.where(F.col("mismatched_lines") > 0)
            .withColumn("mismatch_share", ratio("mismatched_lines", "lines")))


def employee_assignment(orders: DataFrame) -> DataFrame:
    """Share of all orders that name a staff member (known or not)."""
    return (orders.agg(F.count(F.lit(1)).alias("total_orders"),
                       F.count("employee_id").alias("with_employee"))
            .withColumn("employee_assignment_rate",
                        ratio("with_employee", "total_orders")))


def email_quality(customers: DataFrame) -> DataFrame:
    """Customers whose email is NULL, empty or lacks '@', and their share."""
    return (customers.agg(F.count(F.lit(1)).alias("total_customers"),
                          count_where(invalid_email("email")).alias("invalid_email"))
            .withColumn("invalid_email_rate", ratio("invalid_email", "total_customers")))


def _ledger_kpis(ledger: DataFrame) -> list[Column]:
    n = F.count(F.lit(1))
    required = count_where(F.col("required_date").isNotNull())
    return [
        n.alias("total_orders"),
        ratio(F.sum("on_time"), required).alias("on_time_ship_rate"),
        ratio(count_where(F.col("shipped_date").isNotNull()), n).alias("fulfillment_rate"),
        ratio(count_where(F.col("paid_status") == "paid"), n).alias("full_payment_rate"),
        ratio(count_where(F.col("paid_status") == "partial"), n)
        .alias("partial_payment_rate"),
        ratio(count_where(F.col("paid_status") == "unpaid"), n).alias("unpaid_rate"),
        count_where(F.col("paid_status") == "overpaid").alias("overpaid_orders"),
        ratio(count_where(F.col("has_discount") == 1), n).alias("discount_order_rate"),
    ]


def fulfillment_rates(ledger: DataFrame) -> DataFrame:
    k = _ledger_kpis(ledger)
    return ledger.agg(k[0], k[1], k[2])


def payment_rates(ledger: DataFrame) -> DataFrame:
    k = _ledger_kpis(ledger)
    return ledger.agg(k[3], k[4], k[5], k[6])


def _effective_discount(stats: DataFrame) -> DataFrame:
    return stats.select(ratio("discounted_amount", "gross_amount")
                        .alias("effective_discount_rate"))


def _one_row(parts: list[tuple[DataFrame, list[str]]]) -> DataFrame:
    """Combine one-row aggregates side by side without a cartesian join: stack
    each into (name, value) rows, union, and pivot back with known names."""
    stacked = None
    names: list[str] = []
    for df, cols in parts:
        rows = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value"))
            for c in cols])).alias("kv")).select("kv.*")
        stacked = rows if stacked is None else stacked.unionByName(rows)
        names.extend(cols)
    return stacked.agg(*[F.max(F.when(F.col("name") == c, F.col("value"))).alias(c)
                         for c in names])


def discount_rates(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Share of orders with a discount, and discount given over gross of all lines."""
    flagged = order_totals(orders, lines).agg(
        ratio(count_where(F.col("has_discount") == 1), F.count(F.lit(1)))
        .alias("discount_order_rate"))
    return _one_row([(flagged, ["discount_order_rate"]),
                     (_effective_discount(item_stats(lines)), ["effective_discount_rate"])])


TRUST_METRICS = ["total_orders", "on_time_ship_rate", "fulfillment_rate",
                 "full_payment_rate", "partial_payment_rate", "unpaid_rate",
                 "overpaid_orders", "discount_order_rate", "effective_discount_rate",
                 "employee_assignment_rate", "total_customers", "invalid_email_count",
                 "invalid_email_rate"]


def _metric_rows(df: DataFrame, names: list[tuple[str, str]]) -> DataFrame:
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(TRUST_METRICS.index(metric)).alias("pos"),
                 F.lit(metric).alias("metric"),
                 F.col(col).cast("double").alias("value"))
        for metric, col in names])).alias("kv")).select("kv.*")


def trust_summary(orders: DataFrame, lines: DataFrame, payments: DataFrame,
                  customers: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """The 13 data-trust KPIs as ``metric, value`` rows in a fixed order.

    Each source contributes one fused global aggregate; with empty tables every
    aggregate still yields its row, so all 13 metrics are always present.
    """
    if ledger is None:
        ledger = ledger_rows(orders, lines, payments)
    ledger_kpis = ledger.agg(*_ledger_kpis(ledger))
    parts = [
        _metric_rows(ledger_kpis, [(m, m) for m in TRUST_METRICS[:8]]),
        _metric_rows(_effective_discount(item_stats(lines)),
                     [("effective_discount_rate", "effective_discount_rate")]),
        _metric_rows(employee_assignment(orders),
                     [("employee_assignment_rate", "employee_assignment_rate")]),
        _metric_rows(email_quality(customers),
                     [("total_customers", "total_customers"),
                      ("invalid_email_count", "invalid_email"),
                      ("invalid_email_rate", "invalid_email_rate")]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.coalesce(1).orderBy("pos").select("metric", "value")


def monthly_trust_summary(ledger: DataFrame) -> DataFrame:
    """Fulfilment, payment and discount KPIs per calendar month of order date."""
    k = _ledger_kpis(ledger)
    return (ledger.groupBy(month_of("order_date").alias("month"))
            .agg(*k[:7], k[7])
            .select("month", "total_orders", "on_time_ship_rate", "fulfillment_rate",
                    "full_payment_rate", "partial_payment_rate", "unpaid_rate",
                    "overpaid_orders", "discount_order_rate"))


def order_balance_due(recon: DataFrame, as_of: dt.date) -> DataFrame:
    """Orders paid less than their total (exact decimals), with balance and age."""
    return (recon.where(F.col("paid_amount") < F.col("order_total"))
            .select("order_id", "customer_id", "order_date", "order_total", "paid_amount",
                    (F.col("order_total") - F.col("paid_amount")).cast(money.AMOUNT6)
                    .alias("balance_due"),
                    F.datediff(F.lit(as_of), F.to_date("order_date")).cast("int")
                    .alias("days_outstanding")))


def unmatched_payments(payments: DataFrame, orders: DataFrame,
                       lines: DataFrame) -> DataFrame:
    """Payments of unknown orders or of orders without lines, with the reason."""
    with_lines = per_order_lines(lines).select("order_id", F.lit(True).alias("has_lines"))
    state = (orders.select("order_id", F.lit(True).alias("known"))
             .join(with_lines, "order_id", "left"))
    reason = (F.when(F.col("known").isNull(), "unknown_order")
              .when(F.col("has_lines").isNull(), "order_without_lines"))
    return (payments.select("payment_id", "order_id", "amount", "paid_at")
            .join(state, "order_id", "left")
            .withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select("payment_id", "order_id", "amount", "paid_at", "reason"))


def employee_scorecard(staff: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per known staff member: orders, revenue, on-time and full-payment rates."""
    n = F.count(F.lit(1))
    return (ledger.groupBy("employee_id")
            .agg(n.alias("orders_count"),
                 money.exact_sum("order_total").alias("revenue"),
                 ratio(F.sum("on_time"), count_where(F.col("required_date").isNotNull()))
                 .alias("on_time_ship_rate"),
                 ratio(count_where(F.col("paid_status") == "paid"), n)
                 .alias("full_payment_rate"))
            .join(staff.select("employee_id"), "employee_id", "left_semi"))


# Status names (trimmed, any case) that say an order has not left the warehouse
# yet, and the one that says it has.
OPEN_STATUSES = ["pending", "paid"]
SHIPPED_STATUS = "shipped"
PAID_STATUS = "paid"


def order_status_consistency(orders: DataFrame, statuses: DataFrame, lines: DataFrame,
                             payments: DataFrame) -> DataFrame:
    """Orders whose status contradicts their dates, lines or payments; one row per
    order and broken rule:

    - ``unknown_status``: the status id is not in the status table;
    - ``shipped_while_open``: a ship date on a Pending or Paid order;
    - ``shipped_without_date``: a Shipped order with no ship date;
    - ``shipped_before_ordered`` / ``required_before_ordered``: a date earlier than
      the order date;
    - ``shipped_without_lines``: a Shipped order with no order lines;
    - ``paid_without_payment``: a Paid order with no payment row.

    Every order is judged in one pass: the lookups are semi-join flags (distinct
    order ids of lines and payments, combined map-side) and the rules become an
    array that is exploded, so no rule re-reads the orders.
    """
    names = statuses.select("order_status_id",
                            F.lower(F.trim("status_name")).alias("_status"),
                            F.lit(True).alias("_known"))
    with_lines = lines.select("order_id").distinct().withColumn("_has_lines", F.lit(True))
    with_pay = payments.select("order_id").distinct().withColumn("_has_pay", F.lit(True))
    o = (orders.join(names, "order_status_id", "left")
         .join(with_lines, "order_id", "left")
         .join(with_pay, "order_id", "left"))
    status = F.col("_status")
    shipped = F.col("shipped_date").isNotNull()
    rules = [
        ("unknown_status", F.col("_known").isNull()),
        ("shipped_while_open", status.isin(*OPEN_STATUSES) & shipped),
        ("shipped_without_date", (status == SHIPPED_STATUS) & ~shipped),
        ("shipped_before_ordered", F.col("shipped_date") < F.col("order_date")),
        ("required_before_ordered", F.col("required_date") < F.col("order_date")),
        ("shipped_without_lines", (status == SHIPPED_STATUS) & F.col("_has_lines").isNull()),
        ("paid_without_payment", (status == PAID_STATUS) & F.col("_has_pay").isNull()),
    ]
    broken = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                                for name, cond in rules]), lambda x: x.isNotNull())
    return (o.select("order_id", F.explode(broken).alias("rule"), "order_status_id",
                     "order_date", "required_date", "shipped_date"))


def refund_report(payments: DataFrame) -> DataFrame:
    """Refunds (negative payments) per order and payment method: how many, the
    amount given back, the first refund, the order's first positive payment, the
    calendar days between the two, and the share of the order's positive payments
    that was refunded. Orders refunded without any positive payment keep NULL
    for the last three."""
    refunds = (payments.where(F.col("amount") < 0)
               .groupBy("order_id", "payment_method_id")
               .agg(F.count(F.lit(1)).alias("refunds"),
                    (-F.sum("amount")).alias("refunded"),
                    F.min("paid_at").alias("first_refund_at")))
    paid = (payments.where(F.col("amount") > 0).groupBy("order_id")
            .agg(F.sum("amount").alias("_paid"), F.min("paid_at").alias("first_paid_at")))
    return (refunds.join(paid, "order_id", "left")
            .select("order_id", "payment_method_id", "refunds", "refunded",
                    "first_refund_at", "first_paid_at",
                    F.datediff(F.to_date("first_refund_at"), F.to_date("first_paid_at"))
                    .alias("days_to_refund"),
                    ratio("refunded", "_paid").alias("refunded_share")))


def payment_reference_quality(payments: DataFrame, max_length: int) -> DataFrame:
    """Payment references per method and month of payment: missing (NULL or
    blank), padded with spaces, holding lower-case letters, or longer than
    ``max_length`` characters."""
    ref = F.col("reference")
    present = ref.isNotNull() & (F.trim(ref) != "")
    return (payments.groupBy("payment_method_id", month_of("paid_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("payments"),
                 count_where(~present).alias("missing"),
                 count_where(present & (ref != F.trim(ref))).alias("padded"),
                 count_where(present & (ref != F.upper(ref))).alias("lower_case"),
                 count_where(F.char_length(ref) > max_length).alias("over_length")))


def monthly_refund_share(orders: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Refunds of each month's orders as a share of what these orders brought in, and how long
    after the order they came, in calendar days.

    A refund counts in the month of its order. ``lag_p50`` and ``lag_p90`` are the smallest lags
    that half and nine tenths of the refunds do not exceed. They are exact: refunds are
    counted per month and lag first, so a running count over a month's distinct lags finds
    them, however many refunds there are.
    """
    totals = order_totals(orders, lines).select("order_id", "order_date", "order_total")
    revenue = (totals.groupBy(month_of("order_date").alias("month"))
               .agg(money.exact_sum("order_total").alias("revenue")))
    lag = F.datediff(F.to_date("paid_at"), F.to_date("order_date"))
    lags = (payments.where(F.col("amount") < 0).join(totals, "order_id")
            .groupBy(month_of("order_date").alias("month"), lag.alias("lag"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")))
    by_lag = Window.partitionBy("month").orderBy("lag")
    counted = lags.select("*", F.sum("n").over(by_lag).alias("so_far"),
                          F.sum("n").over(Window.partitionBy("month")).alias("of_month"))

    def reaching(percent: int) -> Column:
        return F.min(F.when(100 * F.col("so_far") >= percent * F.col("of_month"), F.col("lag")))

    refunds = counted.groupBy("month").agg(
        F.sum("n").alias("refunds"), (-F.sum("amount")).cast(money.PAID).alias("refunded_amount"),
        F.min("lag").alias("lag_min"), reaching(50).alias("lag_p50"), reaching(90).alias("lag_p90"),
        F.max("lag").alias("lag_max"))
    amount = F.coalesce("refunded_amount", money.zero_paid())
    return revenue.join(refunds, "month", "left").select(
        "month", "revenue", F.coalesce("refunds", F.lit(0)).cast("bigint").alias("refunds"),
        amount.alias("refunded_amount"), ratio(amount, "revenue").alias("refund_share"),
        "lag_min", "lag_p50", "lag_p90", "lag_max")
