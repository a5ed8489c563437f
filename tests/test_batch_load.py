"""Loading a whole batch: rejects take their dependants along, repeats count once, and a
rerun adds nothing. All rows are made up for the test."""

import datetime as dt
from decimal import Decimal

from shopledger.operators.loading import broken_values, distinct_rows, load_batch, with_reasons
from shopledger.schema import DATABASE_TABLES, spec
from shopledger.sources.files import read_stored

NOW = dt.datetime(2024, 6, 1)
ROWS = {
    "payment_method": [(1, "Cash"), (2, "Card"), (3, "cash")],  # 1 and 3 share a name
    "order_status": [(1, "Pending"), (300, "Far")],             # 300 is no small id
    "order_method": [(1, "Online")],
    "shopper": [(1, "Ann", "A", "ann@x.org", None, NOW), (1, "Ann", "A", "ann@x.org", None, NOW),
                (2, "Bo", "B", None, None, NOW), (3, "C" * 81, "C", "c@x.org", None, NOW)],
    "staff_member": [(1, "S", "T", "s@x.org", "desk", True)],
    "catalog_product": [(1, "P-1", "one", Decimal(5), True, NOW)],
    "shopper_address": [(1, 1, "Road", None, "Town", "S", "1", "US", True),
                        (2, 2, "Road", None, "Town", "S", "1", "US", True)],
    "purchase_order": [(1, 1, 1, 1, 1, 1, NOW, None, None), (2, 2, None, 1, 1, None, NOW, None, None),
                       (3, 1, None, 1, 1, 2, NOW, None, None), (4, 1, 9, 1, 1, None, NOW, None, None)],
    "order_line": [(1, 1, 1, 1, Decimal(5), Decimal(0)), (1, 1, 1, 1, Decimal(5), Decimal(0)),
                   (2, 2, 1, 1, Decimal(5), Decimal(0)), (3, 3, 7, 1, Decimal(5), Decimal(0))],
    "order_payment": [(1, 1, 2, Decimal(5), NOW, None), (2, 1, 1, Decimal(5), NOW, None),
                      (3, 4, 2, Decimal(5), NOW, None)],
    "shopper_note": [(1, 1, None, "fine", NOW), (2, 3, None, "gone with customer 3", NOW)],
}
LOADED = {"payment_method": [2], "order_status": [1], "order_method": [1], "shopper": [1],
          "staff_member": [1], "catalog_product": [1], "shopper_address": [1],
          "purchase_order": [1], "order_line": [1], "order_payment": [1], "shopper_note": [1]}


def test_rejects_cascade_and_a_rerun_adds_nothing(spark, scratch):
    batch = {n: spark.createDataFrame(ROWS[n], spec(n).schema) for n in DATABASE_TABLES}
    for _ in range(2):
        counts = {r.table_name: (r.loaded, r.rejected)
                  for r in load_batch(spark, batch, scratch, NOW).collect()}
        for name in DATABASE_TABLES:
            stored = sorted(r[0] for r in read_stored(spark, f"{scratch}/{name}", name).collect())
            assert stored == LOADED[name], name
            assert counts[name] == (len(stored), len(set(ROWS[name])) - len(stored)), name
    reasons = {(r.table_name, r.row_key, r.rule, r.column_name)
               for name in DATABASE_TABLES
               for r in spark.read.parquet(f"{scratch}/_rejects/{name}").collect()}
    assert reasons == {
        ("payment_method", 1, "unique", "method_name"), ("payment_method", 3, "unique", "method_name"),
        ("order_status", 300, "domain", "order_status_id"), ("shopper", 2, "not_null", "email"),
        ("shopper", 3, "domain", "first_name"), ("shopper_address", 2, "foreign_key", "customer_id"),
        ("purchase_order", 2, "foreign_key", "customer_id"),
        ("purchase_order", 3, "foreign_key", "address_id"),
        ("purchase_order", 4, "foreign_key", "employee_id"),
        ("order_line", 2, "foreign_key", "order_id"), ("order_line", 3, "foreign_key", "order_id"),
        ("order_line", 3, "foreign_key", "product_id"),
        ("order_payment", 2, "foreign_key", "payment_method_id"),
        ("order_payment", 3, "foreign_key", "order_id"),
        ("shopper_note", 2, "foreign_key", "customer_id")}


def test_whole_rows_are_not_shuffled_for_a_few_broken_ones(spark, scratch, capsys):
    spark.createDataFrame([(n, n, 1, 1, Decimal(5), Decimal(0)) for n in (1, 2, 2, 3, None, None)],
                          spec("order_line").schema).write.parquet(f"{scratch}/lines")
    spark.createDataFrame([("foreign_key", "order_id", 3, None)],
                          "rule string, column_name string, number bigint, text string") \
        .write.parquet(f"{scratch}/broken")
    lines = spark.read.parquet(f"{scratch}/lines")
    rows = distinct_rows(lines, "order_item_id", f"{scratch}/repeated")
    assert sorted(r.order_item_id or 0 for r in rows.collect()) == [0, 1, 2, 3]
    judged = with_reasons(lines, "order_line", spark.read.parquet(f"{scratch}/broken"))
    assert {r.order_item_id for r in judged.collect()
            if ("foreign_key", "order_id") in map(tuple, r["_reasons"])} == {3}
    judged.explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_counts_and_shared_keys_need_no_scan_of_their_own(spark, scratch, capsys):
    names = ("order_status", "order_method")
    batch = {"order_status": spark.createDataFrame(
                 [(1, "A"), (1, "A"), (2, "B"), (2, "C"), (3, "D"), (None, "E"), (None, "E"), (None, "F")],
                 spec("order_status").schema),
             "order_method": spark.createDataFrame([], spec("order_method").schema)}
    counts = load_batch(spark, batch, scratch, NOW, names)
    assert sorted(map(tuple, counts.collect())) == [("order_method", 0, 0), ("order_status", 2, 4)]
    counts.explain()
    assert "parquet" not in capsys.readouterr().out
    assert {(r.row_key, r.rule) for r in spark.read.parquet(f"{scratch}/_rejects/order_status").collect()} \
        == {(2, "unique"), (None, "not_null")}
    rows, repeated = (spark.read.schema(spec("order_status").schema).parquet(f"{scratch}/{p}/order_status{q}")
                      for p, q in (("_staging", ""), ("_repeated", "/rows")))
    assert sorted(r.status_name for r in repeated.collect()) == ["A", "B", "C", "E", "F"]
    broken = broken_values(rows, "order_status", {}, repeated).where("column_name = 'order_status_id'")
    assert [r.number for r in broken.collect()] == [2]
    assert not any("_staging" in path for path in broken.inputFiles())
