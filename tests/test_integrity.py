"""Integrity checks on hand-made rows."""

from decimal import Decimal

from pyspark.sql import functions as F

from shopledger.operators import lines as lines_ops
from shopledger.operators.integrity import all_violations, check_unique, count_violations
from shopledger.schema import DATABASE_TABLES, spec


def lines(spark, ids):
    return spark.createDataFrame([(i, n, 1, 1, Decimal(5), Decimal(0)) for n, i in enumerate(ids)],
                                 spec("order_line").schema)


def test_a_repeated_key_is_found_by_counting_alone(spark, capsys):
    """Joining the counts with the table again would hold all keys of a part in memory twice."""
    found = check_unique({"order_line": lines(spark, [1, 2, 2, None, None, 3, 3, 3])}, ["order_line"])
    assert sorted(map(tuple, found.collect())) == [
        ("order_line", "unique", "order_item_id", 2), ("order_line", "unique", "order_item_id", 3)]
    found.explain()
    assert "Join" not in capsys.readouterr().out


def test_the_audit_counts_a_repeated_key_once(spark):
    tables = {n: spark.createDataFrame([], spec(n).schema) for n in DATABASE_TABLES}
    tables["order_line"] = lines(spark, [1, 1, 1, 2, 2, 3])
    counts = {(r.table_name, r.rule, r.column_name): r.violations
              for r in count_violations(all_violations(tables)).collect()}
    assert counts == {("order_line", "unique", "order_item_id"): 2,
                      ("order_line", "foreign_key", "order_id"): 3,
                      ("order_line", "foreign_key", "product_id"): 3}


def test_keys_are_counted_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(lines_ops, "LINES_PER_TASK", 100)
    found = check_unique({"order_line": lines(spark, [*range(1000), *range(1000)])}, ["order_line"])
    parts = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(parts) == 1000 and max(parts) < 100
