"""Erasing deleted customers: what goes, what stays, and that a second run changes nothing."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from shopledger.operators import erasure
from shopledger.operators.erasure import TABLES, write_erased
from shopledger.schema import spec
from shopledger.sources.tables import read_tables

DAY = dt.datetime(2024, 5, 1)


def made_up(spark):
    """Made up for the test: customers 1 and 2 are deleted, and 3 orders to an address of 1."""
    rows = {
        "shopper": [(i, f"F{i}", f"L{i}", f"{i}@x.org", "555", DAY) for i in (1, 2, 3)],
        "shopper_address": [(10 * i, i, "a", None, "c", "s", "z", "US", True) for i in (1, 3)],
        "purchase_order": [(1, 1, None, 1, 1, 10, DAY, None, None), (2, 3, None, 1, 1, 10, DAY, None, None),
                           (3, 3, None, 1, 1, 30, DAY, None, None), (4, 1, None, 1, 1, None, DAY, None, None)],
        "shopper_note": [(1, 1, None, "call F1", DAY), (2, 1, None, "again", DAY), (3, 3, None, "n", DAY)],
        "shopper_change": [(1, 1, " Delete ", 1, None, None, None, None, DAY + dt.timedelta(1)),
                           (2, 2, "delete", 1, None, None, None, None, DAY),
                           (3, 3, "update", 1, None, None, None, "556", DAY),
                           (3, 3, "update", 1, None, None, None, "556", DAY),
                           (4, 4, "delete", 2, None, None, None, None, DAY),
                           (5, 5, "update", 3, "G", None, None, None, DAY),
                           (6, 6, "delete", 99, None, None, None, None, DAY),
                           (7, 7, "create", None, "N", "N", "n@x.org", None, DAY)],
    }
    return {name: spark.createDataFrame(r, spec(name).schema) for name, r in rows.items()}


def stored(spark, folder):
    return {name: spark.read.parquet(f"{folder}/{name}") for name in TABLES}


def test_what_goes_and_what_stays(spark, scratch):
    tables = made_up(spark)
    result = {tuple(r) for r in write_erased(spark, tables, f"{scratch}/1").collect()}
    assert result == {(1, DAY, 1, 2, 1, 2), (2, DAY, 0, 0, 0, 0)}
    after = {name: sorted(map(tuple, t.collect()), key=str)
             for name, t in stored(spark, f"{scratch}/1").items()}
    assert after["shopper"] == [(1, "", "", "erased-1@example.invalid", None, DAY),
                                (2, "", "", "erased-2@example.invalid", None, DAY),
                                (3, "F3", "L3", "3@x.org", "555", DAY)]
    assert [r[0] for r in after["shopper_address"]] == [30]
    assert [(r[0], r[5]) for r in after["purchase_order"]] == [(1, None), (2, None), (3, 30), (4, None)]
    assert [r[0] for r in after["shopper_note"]] == [3]
    assert [(r[0], *r[4:8]) for r in after["shopper_change"]] == [
        (i, None, None, None, None) for i in (1, 2, 3, 3, 4)] + [
        (5, "G", None, None, None), (6, None, None, None, None), (7, "N", "N", "n@x.org", None)]
    with pytest.raises(AnalysisException):  # never over an earlier version
        write_erased(spark, tables, f"{scratch}/1")


def test_data_left_behind_is_found(spark, scratch, monkeypatch):
    monkeypatch.setattr(erasure, "_replaced", lambda rows, values: rows.drop("_hit"))
    with pytest.raises(erasure.ErasureIncomplete) as error:
        write_erased(spark, made_up(spark), scratch)
    assert all(f"'{t}'" in str(error.value) for t in ("shopper", "shopper_change", "purchase_order"))


def test_a_second_run_changes_nothing(spark, sf001, scratch):
    first = write_erased(spark, read_tables(spark, sf001), f"{scratch}/1")
    before = stored(spark, f"{scratch}/1")
    assert before["purchase_order"].count() == read_tables(spark, sf001)["purchase_order"].count()
    second = write_erased(spark, before, f"{scratch}/2")
    for name, table in stored(spark, f"{scratch}/2").items():
        assert table.count() == before[name].count()
        assert table.exceptAll(before[name]).count() == 0
    kept = ["customer_id", "deleted_at", "orders_kept"]
    assert first.count() > 0 and second.select(kept).exceptAll(first.select(kept)).count() == 0
    assert second.where("addresses_removed + notes_removed + changes_blanked > 0").count() == 0
