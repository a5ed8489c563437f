"""Versioned customer history stays the same however a customer's updates are cut
into blocks, including one customer who owns most of the feed. Names and emails
are made up for the test."""

import datetime as dt

import pytest

from shopledger.operators import customers as ops
from shopledger.operators.merge import merge_into, read_keyed
from shopledger.plans.customers import CUSTOMER_HISTORY_SCD2_SQL
from shopledger.schema import spec
from shopledger.sources.tables import read_tables
from tests.compare import assert_same_rows


@pytest.mark.parametrize("block", [1, 3, 64])
def test_blocks_match_reference(spark, sf001, odd, block):
    for location in (sf001, odd):
        t = read_tables(spark, location)
        got = ops.customer_history_scd2(t["shopper"], t["shopper_change"], block=block)
        assert_same_rows(got, location, CUSTOMER_HISTORY_SCD2_SQL)


def _replay(stored, updates):
    """Brute force: apply the updates one by one in seq order."""
    out = []
    for cid, first, last, email, created in stored:
        state = [first, last, email]
        versions = [[1, *state, created]]
        for seq, change_id, ucid, values, at in sorted(updates, key=lambda u: (u[0], u[1])):
            if ucid != cid:
                continue
            nxt = [v if v is not None else s for v, s in zip(values, state)]
            if nxt != state:
                state = nxt
                versions.append([len(versions) + 1, *state, at])
        for i, v in enumerate(versions):
            valid_to = versions[i + 1][4] if i + 1 < len(versions) else None
            out.append((cid, v[0], v[1], v[2], v[3], v[4], valid_to, valid_to is None))
    return sorted(out)


def test_hot_customer_across_many_blocks(spark):
    start = dt.datetime(2024, 1, 1)
    stored = [(1, "Hana", "Ito", "hana@example.com", start),
              (2, "Omar", None, "omar@example.com", start),
              (3, "Lea", "Roth", "lea@example.com", start)]
    updates = []
    names = ["Hana", "Hanna", "Hana", None]
    for k in range(200):
        first = names[k % 4]
        # Every fifth update repeats the current values or sends only NULLs.
        last = None if k % 5 == 0 else ("Ito" if k % 7 else "Ito-Sato")
        email = None if k % 3 else f"hana{k % 11}@example.com"
        updates.append((k * 2 + 1, 1000 + k, 1, (first, last, email),
                        start + dt.timedelta(hours=k + 1)))
    updates.append((57, 5000, 2, (None, "Aziz", None), start + dt.timedelta(days=2)))
    updates.append((58, 5001, 2, (None, "Aziz", None), start + dt.timedelta(days=3)))
    customers = spark.createDataFrame(
        [(c, f, l, e, None, at) for c, f, l, e, at in stored], spec("shopper").schema)
    changes = spark.createDataFrame(
        [(cid_change, seq, "update", cid, *vals, None, at)
         for seq, cid_change, cid, vals, at in updates], spec("shopper_change").schema)
    expected = _replay(stored, updates)
    for block in (1, 4, 50, 1 << 16):
        got = sorted(tuple(r) for r in ops.customer_history_scd2(
            customers, changes, block=block).collect())
        assert got == expected, block
    current = {r[0]: r for r in expected if r[7]}
    table, _ = ops.customer_update(customers, changes)
    for r in table.collect():
        assert (r.first_name, r.last_name, r.email) == current[r.customer_id][2:5]


def test_stored_history_closes_versions_and_takes_a_feed_once(spark, sf001, scratch):
    t, key, path = read_tables(spark, sf001), ["customer_id", "version"], f"{scratch}/history"
    early = t["shopper_change"].where("seq % 1000 < 500")
    first = ops.customer_history_scd2(t["shopper"], early)
    merge_into(spark, path, first, key)
    for changes, more in ((early, False), (t["shopper_change"].where("seq >= 0"), True)):
        history = ops.customer_history_scd2(t["shopper"], changes)
        counts = {r.action: r.rows for r in merge_into(spark, path, history, key).collect()}
        assert (counts["inserted"] > 0) == (counts["updated"] > 0) == more
        stored = read_keyed(spark, path, key)
        assert stored.exceptAll(history.select(*stored.columns)).count() == 0
        assert stored.where("is_current").count() == t["shopper"].count()
