import math

import numpy as np
import pytest

from shopledger.llm import hard_negatives as miner

NAN, INF = float("nan"), float("inf")


def mined(spark, rows, every):
    frame = spark.createDataFrame(
        [(i, label, v, "x", 1) for i, label, v in rows],
        "vec_id bigint, label int, embedding array<float>, tree_group string, score int")
    frame = frame.withColumn("vector", miner.whole_vector("embedding"))
    found = miner.hard_negatives(frame.where(f"vec_id % {every} = 0"), frame).collect()
    return sorted(tuple(r) for r in found)


def brute(rows, every):
    whole = {(i, label, tuple(math.floor(256 * float(np.float32(x))) for x in v))
             for i, label, v in rows
             if None not in (i, label) and v and None not in v and np.isfinite(v).all()}
    out = []
    for i, label, v in whole:
        if i % every:
            continue
        scores = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), j, other)
                        for j, other, w in whole if len(w) == len(v) and j != i)
        for score, positive, _ in [s for s in scores if s[2] == label][:5]:
            fits = [s for s in scores if s[2] != label and -30 * score <= -100 * s[0] <= -90 * score]
            out += [(i, positive, rank, j, -score, -s)
                    for rank, (s, j, _) in enumerate(fits[:10], 1)]
    return sorted(out)


ODD = [(7000, 1, None), (7001, 1, [NAN] * 8), (7002, 1, [INF] * 8), (7003, 1, [None] * 8),
       (7004, None, [1.0] * 8), (None, 1, [1.0] * 8), (7005, 1, []), (7010, 2, [1.0, 2.0]),
       (7011, 2, [1.0, 2.0]), (7012, 3, [1.0, 1.0]), (7020, 1, [0.0] * 8)]


@pytest.mark.parametrize("copies", [1, 400])
def test_equals_a_full_comparison(spark, monkeypatch, copies):
    """With copies, a third of all rows is one vector, so that most scores tie."""
    monkeypatch.setattr(miner, "TREE_ROWS", 100)
    monkeypatch.setattr(miner, "LEAF_ROWS", 8)
    monkeypatch.setattr(miner, "ANCHORS_AT_ONCE", 16)
    random = np.random.default_rng(copies)
    centres = random.normal(size=(12, 8))
    vectors = centres[random.integers(12, size=1200)] + random.normal(size=(1200, 8)) * 0.3
    vectors[:copies] = vectors[0]
    rows = [(i, int(random.integers(3)), v) for i, v in enumerate(vectors.tolist())]
    rows += [*ODD, rows[10]]
    want = brute(rows, 10)
    assert len(want) > 1000
    assert mined(spark, rows, 10) == want


def test_no_rows(spark):
    assert mined(spark, [], 10) == []


def test_tree_covers_its_rows():
    vectors = np.floor(np.random.default_rng(1).normal(size=(2000, 6)) * 256)
    tree = miner.build_tree(np.arange(2000), np.zeros(2000, int), vectors)
    assert sorted(tree.ids) == [*range(2000)] and (vectors[tree.ids] == tree.vectors).all()
    extra = np.sqrt(np.maximum(tree.length ** 2 - (tree.vectors ** 2).sum(axis=1), 0))
    raised = np.column_stack([tree.vectors, extra]) / tree.length
    for node in tree.nodes:
        angles = np.arccos(np.clip(raised[node["start"]:node["stop"]] @ raised[node["centre"]],
                                   -1, 1))
        assert angles.max() <= node["angle"] + 1e-6
