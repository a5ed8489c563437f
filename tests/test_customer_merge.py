"""Merging duplicate customers: what survives, what moves, and that nothing is lost."""

from pyspark.sql import functions as F

from shopledger.operators.customer_merge import CHILDREN, write_merged
from shopledger.schema import spec
from shopledger.sources.tables import read_tables


def test_chain_of_duplicates(spark, scratch):
    """Made up for the test: 1, 2 and 3 are linked through an email and a phone number."""
    rows = [(3, "C", "C", None, "555 123 45 67"), (1, "A", "A", None, None),
            (2, "B", "B", "b@x.org", "5551234567"), (5, "E", "E", " @ ", None),
            (6, "F", "F", "@", None), (7, "G", "G", "b@x.org", None), (8, "H", "H", "", "12")]
    customers = spark.createDataFrame([r + (None,) for r in rows], spec("shopper").schema)
    tables = {"shopper": customers}
    for name in CHILDREN:
        tables[name] = spark.createDataFrame(
            [(i, c) + (None,) * (len(spec(name).columns) - 2)
             for i, c in enumerate([7, 7, 3, 1, 99, 2])], spec(name).schema)
    merged = {r[0]: tuple(r)[1:] for r in write_merged(spark, tables, scratch).collect()}
    assert merged == {1: (None, None, 1, 1, 1, 1), 2: ("b@x.org", "5551234567", 3, 4, 4, 4),
                      5: (" @ ", None, 1, 0, 0, 0), 6: ("@", None, 1, 0, 0, 0),
                      8: ("", "12", 1, 0, 0, 0)}
    moved = spark.read.parquet(f"{scratch}/customer_map").collect()
    assert {tuple(r) for r in moved} == {(3, 2), (7, 2)}


def test_nothing_is_lost_and_merging_again_changes_nothing(spark, sf001, scratch):
    tables = read_tables(spark, sf001)
    first = write_merged(spark, tables, f"{scratch}/1")
    assert first.agg(F.sum("merged")).first()[0] == tables["shopper"].count()
    assert first.where("merged > 1").count() > 0
    for name in CHILDREN:
        after = spark.read.parquet(f"{scratch}/1/{name}")
        assert after.drop("customer_id").exceptAll(tables[name].drop("customer_id")).count() == 0
        assert after.count() == tables[name].count()
    again = {n: spark.read.parquet(f"{scratch}/1/{n}") for n in ("shopper", *CHILDREN)}
    second = write_merged(spark, again, f"{scratch}/2")
    assert second.drop("merged").exceptAll(first.drop("merged")).count() == 0
    assert spark.read.parquet(f"{scratch}/2/customer_map").count() == 0
