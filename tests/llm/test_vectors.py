import numpy as np
import pytest

from shopledger.llm.nearest import nearest_neighbours
from shopledger.llm.vector_links import near_duplicate_vectors
from tests.llm.cases import read, roots

NAN, INF = float("nan"), float("inf")


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "x", 3) for i, v in rows],
                                 "vec_id bigint, embedding array<float>, item string, key int")


def usable(v):
    return v is not None and None not in v and np.isfinite(v).all() and any(v)


def clusters(seed, count, copies, size=16):
    random = np.random.default_rng(seed)
    centres = random.normal(size=(count, size))
    rows = np.repeat(centres, copies, axis=0)
    return (rows + random.normal(size=rows.shape) * 0.08).astype(np.float32).tolist()


ODD = [(900, None), (901, [0.0] * 16), (902, [NAN] * 16), (903, [INF] + [1.0] * 15),
       (904, [None] + [1.0] * 15), (905, [1.0, 2.0]), (906, [2.0, 4.0]), (907, []),
       (908, [1.0] * 16), (909, [1.0] * 16), (909, [1.0] * 16), (None, [1.0] * 16)]


def brute_links(rows, cosine=0.95):
    links = []
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if usable(a) and usable(b) and len(a) == len(b):
                x, y = np.array(a, float), np.array(b, float)
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= cosine:
                    links.append((i, j))
    return links


def test_links_of_odd_and_clustered_vectors(spark):
    rows = [*enumerate(clusters(1, 30, 8)), *ODD]
    links = brute_links(rows)
    want = np.zeros(len(rows), int)
    for a, b in links:
        want[a] += 1
        want[b] += 1
    found = near_duplicate_vectors(vectors(spark, rows)).collect()
    assert len(found) == len(rows)
    count = {}
    for (i, _), n in zip(rows, want, strict=True):
        count.setdefault(i, []).append(int(n))
    assert all(r.n_links <= max(count[r.vec_id]) for r in found)
    assert sum(r.n_links for r in found) >= 0.97 * want.sum()
    assert all(r.kept == (r.vec_id == r.component_id) for r in found if r.vec_id is not None)
    lone = {r.vec_id: r for r in found if r.vec_id in (900, 901, 902, 903, 904, 907)}
    assert all((r.n_links, r.component_id, r.kept) == (0, i, True) for i, r in lone.items())
    assert near_duplicate_vectors(vectors(spark, [])).count() == 0


def test_components_are_the_true_ones(spark):
    """Groups of near vectors, a third of the rows in one, and a chain whose ends are far apart."""
    random = np.random.default_rng(6)
    sizes = [150, *[6] * 40]
    rows = np.repeat(random.normal(size=(len(sizes), 32)), sizes, axis=0)
    rows += random.normal(size=rows.shape) * 0.05
    turn = np.arange(20)[:, None] * 0.2
    chain = np.cos(turn) * np.eye(1, 32) + np.sin(turn) * np.eye(1, 32, 1)
    rows = [*enumerate(np.concatenate([rows, chain]).tolist())]
    random.shuffle(rows)
    links = brute_links(rows)
    least = {}
    for (i, _), root in zip(rows, whole := roots(len(rows), links), strict=True):
        least[root] = min(i, least.get(root, i))
    want = {i: least[root] for (i, _), root in zip(rows, whole, strict=True)}
    assert len(set(want.values())) == len(sizes) + 1
    found = near_duplicate_vectors(vectors(spark, rows)).collect()
    assert {r.vec_id: r.component_id for r in found} == want


def test_links_within_a_large_group(spark):
    random = np.random.default_rng(3)
    rows = random.normal(size=(3000, 64))
    rows[:1000] = rows[0] + random.normal(size=(1000, 64)) * 0.2
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.95).sum() - len(rows)
    found = near_duplicate_vectors(vectors(spark, [*enumerate(rows.tolist())])).collect()
    assert want > 500_000
    assert 0.95 * want <= sum(r.n_links for r in found) <= want


@pytest.mark.parametrize("tables", ["odd", "sf0001"])
def test_recall_over_whole_tables(spark, request, tables):
    location = request.getfixturevalue(tables)
    rows = [(r["vec_id"], r["embedding"]) for r in read(location, "embeddings")]
    links = brute_links(rows)
    found = near_duplicate_vectors(spark.read.parquet(f"{location}/embeddings.parquet")).collect()
    assert 0.95 * 2 * len(links) <= sum(r.n_links for r in found) <= 2 * len(links)
    whole = roots(len(rows), links)
    assert len({r.component_id for r in found}) >= len({rows[r][0] for r in whole}) * 0.99


def test_neighbours_match_all_distances(spark, odd):
    cases = [[*enumerate(clusters(2, 50, 9)), *ODD],
             [(r["vec_id"], r["embedding"]) for r in read(odd, "embeddings")]]
    for rows in cases:
        frame = vectors(spark, rows)
        found = nearest_neighbours(frame.where("vec_id % 100 = 0"), frame).collect()
        valid = {(i, tuple(v)) for i, v in rows if i is not None and usable(v)}
        want = []
        for q, v in valid:
            if q % 100 == 0:
                near = sorted((np.sqrt(((np.array(v) - np.array(w)) ** 2).sum()), i)
                              for i, w in valid if i != q and len(w) == len(v))
                want += [(q, k, i, d) for k, (d, i) in enumerate(near[:10], 1)]
        found = sorted((r.query_id, r.rank, r.vec_id, r.score) for r in found)
        assert [r[:3] for r in found] == [r[:3] for r in sorted(want)]
        assert np.allclose([r[3] for r in found], [r[3] for r in sorted(want)], rtol=1e-12)
    empty = vectors(spark, [])
    assert nearest_neighbours(empty, empty).count() == 0


def test_search_broadcasts_no_side(spark):
    random = np.random.default_rng(4)
    rows = vectors(spark, enumerate(random.normal(size=(20_000, 8)).tolist()))
    found = nearest_neighbours(rows.where("vec_id % 10 = 0"), rows)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Broadcast" not in plan
    assert found.groupBy("query_id").count().where("count = 10").count() == 2000
