"""Orders that name their customers, staff, products and lookups instead of numbering them."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shopledger.functions.text import plain
from shopledger.operators import lines as lines_ops
from shopledger.operators.order_load import (LINE_NAMES, load_named_orders, resolve_names,
                                             spelled_as_in)
from shopledger.schema import spec
from shopledger.sources.files import read_stored

NOON = dt.datetime(2024, 5, 1, 12)


def _table(spark, name, rows):
    """Rows given as the first columns of a table; the others are null."""
    schema = spec(name).schema
    return spark.createDataFrame([r + (None,) * (len(schema) - len(r)) for r in rows], schema)


def _tables(spark):
    """Made up for the test: emails that repeat in other case, and several primary addresses."""
    return {
        "shopper": _table(spark, "shopper", [
            (1, "Ann", "A", "ann@x.org"), (2, "Bo", "B", "BO@x.org"), (3, "Bo", "C", "bö@X.org"),
            (4, "Di", "D", "di@x.org"), (5, "El", "E", None), (6, "Fi", "F", " ann@x.org")]),
        "shopper_address": _table(spark, "shopper_address", [
            (i, c, "1 Road", None, "Town", "S", "1", "US", p)
            for i, c, p in [(10, 1, True), (11, 1, False), (12, 4, True), (13, 4, True)]]),
        "staff_member": _table(spark, "staff_member", [
            (1, "S", "T", "desk@x.org"), (2, "S", "U", "twin@x.org"), (3, "S", "V", "TWIN@x.org")]),
        "catalog_product": _table(spark, "catalog_product", [
            (1, "P-1", "one"), (2, "Q-1", "two"), (3, "q-1", "three")]),
        "order_status": _table(spark, "order_status", [(1, "Pending"), (2, "Paid")]),
        "order_method": _table(spark, "order_method", [(1, "Online")]),
        "payment_method": _table(spark, "payment_method", [(1, "Cash"), (2, "Card")]),
    }


ORDERS = [
    (1, "ANN@X.ORG", "Desk@x.org", "paid", "online"),
    (2, "bo@x.org", None, "Paid", "Online"),            # two customers
    (3, "di@x.org", None, "Paid", "Online"),            # two primary addresses
    (4, "ann@x.org", "twin@x.org", "Paid", "Online"),   # two staff members
    (5, "ann@x.org", "nobody@x.org", "Paid", "Online"),  # loads without a staff member
    (6, None, None, "Paid", "Online"), (7, "ann@x.org", None, "Lost", None),
    (8, " ann@x.org", None, "Pending", "Online"),       # another customer: names aren't trimmed
]


def _batch(spark, orders):
    ids = [o[0] for o in orders]
    lines = [(100 + i, o, s, 1, Decimal(5), Decimal(0)) for i, (o, s) in enumerate(
        [(1, "p-1"), (1, "P-1"), (1, "Q-1"), (1, None), (2, "P-1"), (5, "P-1"), (99, "P-1")])
        if o in ids or o == 99]
    payments = [(200 + i, o, m, Decimal(5), NOON, None) for i, (o, m) in enumerate(
        [(1, "CASH"), (1, "Wire"), (3, "Cash"), (8, "card")]) if o in ids]
    return (
        spark.createDataFrame(
            [o + (NOON, None, None) for o in orders],
            "order_id bigint, customer_email string, employee_email string, status_name string, "
            "method_name string, order_date timestamp_ntz, required_date timestamp_ntz, "
            "shipped_date timestamp_ntz"),
        spark.createDataFrame(
            lines + lines[:1], "order_item_id bigint, order_id bigint, sku string, quantity int, "
            "unit_price_at_sale decimal(10,2), discount_pct decimal(5,2)"),
        spark.createDataFrame(
            payments, "payment_id bigint, order_id bigint, method_name string, "
            "amount decimal(10,2), paid_at timestamp_ntz, reference string"))


def _stored(spark, target, name):
    return sorted(r[0] for r in read_stored(spark, f"{target}/{name}", name).collect())


def test_names_become_ids_and_rejects_say_why(spark, scratch):
    rows = load_named_orders(spark, *_batch(spark, ORDERS), _tables(spark), scratch).collect()
    nothing = (False, None, None, None, None, None, 0, 0)
    assert {r[0]: tuple(r)[1:] for r in rows} == {
        1: (True, 1, 1, 2, 1, 10, 2, 1), 5: (True, 1, None, 2, 1, 10, 1, 0),
        8: (True, 6, None, 1, 1, None, 0, 1), 2: nothing, 3: nothing, 4: nothing, 6: nothing,
        7: nothing}
    assert _stored(spark, scratch, "purchase_order") == [1, 5, 8]
    assert _stored(spark, scratch, "order_line") == [100, 101, 105]
    assert _stored(spark, scratch, "order_payment") == [200, 203]

    def rejects(name):
        return {r[0]: set(r.reasons)
                for r in spark.read.parquet(f"{scratch}/_rejects/{name}").collect()}

    assert rejects("purchase_order") == {
        2: {"ambiguous customer_email"}, 3: {"several primary addresses"},
        4: {"ambiguous employee_email"}, 6: {"unknown customer_email"},
        7: {"unknown status_name", "unknown method_name"}}
    assert rejects("order_line") == {
        102: {"ambiguous sku"}, 103: {"unknown sku"}, 104: {"rejected order"},
        106: {"unknown order"}}
    assert rejects("order_payment") == {201: {"unknown method_name"}, 202: {"rejected order"}}


def test_a_rerun_adds_only_what_is_missing(spark, scratch):
    tables = _tables(spark)
    load_named_orders(spark, *_batch(spark, ORDERS[:1]), tables, scratch)
    first = [_stored(spark, scratch, n) for n in ("purchase_order", "order_line", "order_payment")]
    assert first == [[1], [100, 101], [200]]
    for _ in range(2):
        load_named_orders(spark, *_batch(spark, ORDERS), tables, scratch)
        assert [_stored(spark, scratch, n) for n in (
            "purchase_order", "order_line", "order_payment")] == [
                [1, 5, 8], [100, 101, 105], [200, 203]]


def test_orders_are_joined_in_parts_of_bounded_size(spark, scratch, monkeypatch):
    monkeypatch.setattr(lines_ops, "LINES_PER_TASK", 10)
    orders = [(i, "ann@x.org", None, "Paid", "Online") for i in range(400)]
    found = load_named_orders(spark, *_batch(spark, orders), _tables(spark), scratch)
    parts = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(parts) == 400 and max(parts) < 30


def test_lines_are_joined_by_the_spelling_of_their_sku(spark, capsys):
    names = spark.createDataFrame([("P-1", 1, 1), ("é-2", 2, 1), ("Q", 3, 2)],
                                  "name string, id bigint, matches bigint")
    wanted = {"p-1": 1, "P-1": 1, "E-2": 2, "q": None, " Q": None, "": None, None: None}
    rows = spark.createDataFrame([(sku,) for sku in [*wanted, "p-1", None]], "sku string")
    spelled = spelled_as_in(rows, "sku", names)
    assert sorted(map(tuple, spelled.collect())) == [
        ("E-2", 2, 1), ("P-1", 1, 1), ("p-1", 1, 1), ("q", 3, 2)]
    maps = {"product_id": spark.createDataFrame(spelled.collect(), names.schema)}
    found = resolve_names(rows, LINE_NAMES, maps, plain)
    assert found.count() == 9
    assert {r.sku: r.product_id for r in found.collect()} == wanted
    assert {r.sku for r in found.collect() if r.reasons == ["ambiguous sku"]} == {"q"}
    found.explain()
    assert "collationkey" not in capsys.readouterr().out
