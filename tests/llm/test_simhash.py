import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopledger.llm import links, simhash
from tests.llm.cases import documents, ordered, read, roots


def expected(rows, words=4, bits=4):
    prints = np.array([simhash.fingerprint(t or "", words) for _, t in rows]).view(np.uint64)
    near = np.argwhere(np.bitwise_count(prints[:, None] ^ prints[None]) <= bits)
    found = roots(len(rows), near)
    least = {}
    for (i, _), root in zip(rows, found, strict=True):
        least[root] = min((x for x in (least.get(root), i) if x is not None), default=None)
    return ordered((i, f"{int(p):016x}", least[r])
                   for (i, _), p, r in zip(rows, prints, found, strict=True))


def result(frame):
    return ordered(tuple(r) for r in
                   frame.select("doc_id", "fingerprint", "component_id").collect())


def test_fingerprint_by_hand(spark):
    shingles = ["the quick brown fox", "quick brown fox jumps", "brown fox jumps over"]
    hashes = [spark.range(1).select(F.xxhash64(F.lit(s))).first()[0] for s in shingles]
    want = sum((sum(h >> b & 1 for h in hashes) > 1) << b for b in range(64))
    assert simhash.fingerprint("The quick\tBROWN fox \n jumps over") % (1 << 64) == want
    assert simhash.fingerprint(" \n") == 0


def test_components_match_all_pairs(spark, odd):
    rows = [(d["doc_id"], d["text"]) for d in read(odd, "documents")]
    assert result(simhash.near_duplicates(spark.read.parquet(f"{odd}/documents.parquet"))) \
        == expected(rows)


def test_odd_rows(spark):
    frame = documents(spark)
    rows = [(r.doc_id, r.text) for r in frame.collect()]
    assert result(simhash.near_duplicates(frame)) == expected(rows)
    assert simhash.near_duplicates(documents(spark, [])).count() == 0
    kept = simhash.without_near_duplicates(frame)
    assert kept.columns == frame.columns
    assert kept.count() == simhash.near_duplicates(frame).select("root").distinct().count()


@pytest.mark.parametrize("size", [3, 2048])
def test_links_in_hot_groups(spark, monkeypatch, size):
    """Fingerprints around a few centres, with groups cut into chunks or left whole."""
    random.seed(5)
    centres = [random.getrandbits(64) for _ in range(4)] + [0, (1 << 64) - 1]
    values = {c for c in centres}
    for c in centres:
        for _ in range(60):
            values.add(c ^ sum(1 << b for b in random.sample(range(64), random.randint(1, 7))))
    prints = np.array(sorted(values), np.uint64)
    want = roots(len(prints), np.argwhere(np.bitwise_count(prints[:, None] ^ prints[None]) <= 4))
    monkeypatch.setattr(simhash, "bounded_groups", lambda items: links.bounded_groups(items, size))
    frame = spark.createDataFrame([(int(x),) for x in prints.view(np.int64)], "item bigint")
    found = simhash.fingerprint_links(frame, 4, 6).collect()
    place = {int(x): i for i, x in enumerate(prints.view(np.int64))}
    assert roots(len(prints), [(place[r.a], place[r.b]) for r in found]) == want


def test_long_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(200)]
    frame = spark.createDataFrame([*chain, (5, 5), (None, 3), (2, 1)], "a bigint, b bigint")
    found = {r.node: r.root for r in links.components(frame).collect()}
    assert found == {**dict.fromkeys(range(301), 0), **dict.fromkeys(range(1000, 1200), 1000)}
    assert links.components(frame.limit(0)).count() == 0


def test_the_callers_columns_stay(spark):
    frame = spark.createDataFrame(
        [(i, text, f"mongo-{i}", f"{i}", True) for i, text in enumerate(["a b c", "a b c", "d"])],
        "doc_id bigint, text string, _id string, _hash string, _none boolean")
    kept = simhash.without_near_duplicates(frame)
    assert kept.columns == frame.columns
    assert sorted(map(tuple, kept.collect())) == [(0, "a b c", "mongo-0", "0", True),
                                                  (2, "d", "mongo-2", "2", True)]
