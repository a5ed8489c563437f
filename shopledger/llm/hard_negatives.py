"""Hard negatives for labelled vectors: rows of other labels that score almost as high as an
anchor's true matches, by inner product.

Candidates stand in cover trees. Every vector is first given one more component that
brings all of a tree to the same length; an anchor gets a zero there, so products stay as they
are, while a node's covering angle bounds the products of all rows below it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TREE_ROWS = 4096
LEAF_ROWS = 64
CHILDREN = 16
TREES_AT_ONCE = 4
ANCHORS_AT_ONCE = 512
BLOCKS_AT_ONCE = 16
#: Products of rows no longer than this are whole numbers that doubles and the keys hold.
LONGEST = 1 << 24
NODE = np.dtype([("start", "<i4"), ("stop", "<i4"), ("parent", "<i4"), ("level", "<i4"),
                 ("centre", "<i4"), ("angle", "<f8")])
TREE = ("dimension int, ids binary, labels binary, vectors binary, nodes binary, length double")
PAIR = "anchor_id bigint, positive_id bigint, positive_score bigint, vec_id bigint, score bigint"


@dataclass
class CoverTree:
    """Rows in the order of the tree's leaves, and its nodes level by level."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    nodes: np.ndarray
    length: float  # that all rows have with their additional component


def build_tree(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> CoverTree:
    """Each node is cut around centres far apart, with half the radius on each further level,
    until it has few rows or all are alike. A node keeps the true angle that covers it."""
    squares = (vectors * vectors).sum(axis=1)
    length = float(np.sqrt(squares.max()))
    raised = np.column_stack([vectors, np.sqrt(np.maximum(length ** 2 - squares, 0))])

    def away(rows, centre):
        return np.sqrt(((raised[rows] - raised[centre]) ** 2).sum(axis=1))

    order = np.arange(len(ids))
    root = away(order, 0)
    nodes = [(0, len(ids), -1, 0, 0, root.max())]
    reach, level, at = root.max() / 2, 1, 0
    while at < len(nodes):
        end = len(nodes)
        for number in range(at, end):
            start, stop, _, _, centre, radius = nodes[number]
            if stop - start <= LEAF_ROWS or radius == 0:
                continue
            rows = order[start:stop].copy()
            near, own = away(rows, centre), np.zeros(len(rows), int)
            centres = [centre]
            while len(centres) < CHILDREN and (len(centres) == 1 or near.max() > reach):
                centres.append(int(rows[near.argmax()]))
                gap = away(rows, centres[-1])
                own[gap < near] = len(centres) - 1
                near = np.minimum(near, gap)
            sorted_rows = np.argsort(own, kind="stable")
            order[start:stop] = rows[sorted_rows]
            bounds = start + np.searchsorted(own[sorted_rows], np.arange(len(centres) + 1))
            nodes += [(a, b, number, level, c, near[own == i].max())
                      for i, (a, b, c) in enumerate(zip(bounds[:-1], bounds[1:], centres,
                                                        strict=True)) if b > a]
        at, level, reach = end, level + 1, reach / 2
    out = np.array(nodes, NODE)
    # A chord of a sphere as the angle that it spans.
    out["angle"] = 2 * np.arcsin(np.minimum(out["angle"] / (2 * length or 1), 1)) + 1e-7
    place = np.empty(len(order), int)
    place[order] = np.arange(len(order))
    out["centre"] = place[out["centre"]]
    return CoverTree(ids[order], labels[order], vectors[order], out, length)


def best_in_tree(tree: CoverTree, vectors: np.ndarray, anchor: np.ndarray, taken, k: int,
                 low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``query, score, id`` of the ``k`` best rows of a tree for each query, in no order.

    Query i belongs to ``vectors[anchor[i]]`` and takes rows that ``taken(query, rows)`` allows
    with scores from ``low[i]`` to ``high[i]``. Going down level by level, a node is left
    out for a query if no product below it can lie in that window. Of the leaves, those
    that may hold the best come first, and later ones are skipped by queries that they
    can't improve; what remains is scored exactly.
    """
    nodes = tree.nodes
    size = np.sqrt((vectors * vectors).sum(axis=1))[:, None] * tree.length
    product = vectors @ tree.vectors[nodes["centre"]].T
    middle = np.arccos(np.clip(product / np.maximum(size, 1e-300), -1, 1))
    slack = 1e-6 * size + 1e-6
    upper = size * np.cos(np.maximum(middle - nodes["angle"], 0)) + slack
    lower = size * np.cos(np.minimum(middle + nodes["angle"], np.pi)) - slack
    alive = np.zeros((len(anchor), len(nodes)), bool)
    for level in range(nodes["level"].max() + 1):
        here = np.flatnonzero(nodes["level"] == level)
        bounds = anchor[:, None], here
        alive[:, here] = (upper[bounds] >= low[:, None]) & (lower[bounds] <= high[:, None])
        if level:
            alive[:, here] &= alive[:, nodes["parent"][here]]
    leaves = np.setdiff1d(np.arange(len(nodes)), nodes["parent"])
    hope = np.where(alive[:, leaves], np.minimum(upper[anchor][:, leaves], high[:, None]), -np.inf)
    # Score and place among the ids in one number, so that ties go to the smaller id.
    rows = len(tree.ids)
    by_id = np.argsort(tree.ids, kind="stable")
    later = np.empty(rows, np.int64)
    later[by_id] = rows - 1 - np.arange(rows)
    none = np.iinfo(np.int64).min
    best = np.full((len(anchor), k), none)
    for leaf in np.argsort(-hope.max(axis=0, initial=-np.inf), kind="stable"):
        least = best.min(axis=1)
        worst = np.where(least == none, -np.inf, least // rows)
        queries = np.flatnonzero((hope[:, leaf] > -np.inf) & (hope[:, leaf] >= worst))
        if not len(queries):
            continue
        part = slice(nodes["start"][leaves[leaf]], nodes["stop"][leaves[leaf]])
        users, user = np.unique(anchor[queries], return_inverse=True)
        scores = np.rint(vectors[users] @ tree.vectors[part].T).astype(np.int64)[user]
        fits = (taken(queries, part) & (scores >= low[queries, None])
                & (scores <= high[queries, None]))
        keys = np.concatenate([best[queries], np.where(fits, scores * rows + later[part], none)],
                              axis=1)
        best[queries] = np.partition(keys, -k, axis=1)[:, -k:]
    query, held = np.nonzero(best != none)[0], best[best != none]
    return query, held // rows, tree.ids[by_id[rows - 1 - held % rows]]


def _binary(values: np.ndarray) -> pa.Array:
    return pa.array([values.tobytes()], pa.binary())


def _trees(batches):
    """Trees over the rows of a partition, one for each length of vectors at a time."""
    waiting: dict[int, list[pa.RecordBatch]] = {}

    def tree(n: int):
        rows = pa.Table.from_batches(waiting.pop(n)).combine_chunks()
        for start in range(0, rows.num_rows, TREE_ROWS):
            part = rows.slice(start, TREE_ROWS)
            vectors = np.asarray(part["vector"].combine_chunks().flatten(), np.float64)
            made = build_tree(part["vec_id"].to_numpy(), part["label"].to_numpy(),
                              vectors.reshape(part.num_rows, n))
            yield pa.RecordBatch.from_arrays(
                [pa.array([n], pa.int32()), _binary(made.ids), _binary(made.labels),
                 _binary(made.vectors), _binary(made.nodes), pa.array([made.length])],
                names=["dimension", "ids", "labels", "vectors", "nodes", "length"])

    for batch in batches:
        sizes = np.asarray(batch.column(2).value_lengths())
        for n in np.unique(sizes).tolist():
            waiting.setdefault(n, []).append(batch.filter(pa.array(sizes == n)))
            if sum(b.num_rows for b in waiting[n]) >= TREE_ROWS:
                yield from tree(n)
    for n in [*waiting]:
        yield from tree(n)


def _search(k: int, low: float | None, high: float | None):
    """A search of some anchors in some trees. Without bounds it finds rows of the anchor's own
    label, otherwise those of others, scored within these shares of the positive's score."""
    def run(anchors: pa.Table, trees: pa.Table) -> pa.Table:
        out = []
        sizes = np.asarray(anchors["vector"].combine_chunks().value_lengths())
        for row in trees.to_pylist():
            n = row["dimension"]
            tree = CoverTree(np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["labels"], "<i8"),
                             np.frombuffer(row["vectors"], "<f8").reshape(-1, n),
                             np.frombuffer(row["nodes"], NODE), row["length"])
            fitting = anchors.filter(pa.array(sizes == n))
            for start in range(0, fitting.num_rows, ANCHORS_AT_ONCE):
                part = fitting.slice(start, ANCHORS_AT_ONCE).combine_chunks()
                out.append(_in_tree(tree, part, n))
        if not out:
            return pa.Table.from_pylist([], schema=RESULT)
        found = pa.concat_tables(out)
        # Only the best of all these trees leave the task.
        order = np.lexsort([found["vec_id"].to_numpy(), -found["score"].to_numpy(),
                            found["positive_id"].to_numpy(), found["anchor_id"].to_numpy()])
        found = found.take(pa.array(order))
        pair = np.column_stack([found["anchor_id"].to_numpy(), found["positive_id"].to_numpy()])
        new = np.concatenate([[True], (pair[1:] != pair[:-1]).any(axis=1)])[:len(pair)]
        first = np.maximum.accumulate(np.where(new, np.arange(len(pair)), 0))
        return found.filter(pa.array(np.arange(len(pair)) - first < k))

    def _in_tree(tree: CoverTree, part: pa.Table, n: int) -> pa.Table:
        ids, labels = part["vec_id"].to_numpy(), part["label"].to_numpy()
        vectors = np.asarray(part["vector"].combine_chunks().flatten(), np.float64).reshape(-1, n)
        if low is None:
            anchor = np.arange(len(ids))
            positive = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
            bounds = np.full(len(ids), -np.inf), np.full(len(ids), np.inf)

            def taken(queries, rows):
                return ((tree.labels[rows] == labels[anchor[queries], None])
                        & (tree.ids[rows] != ids[anchor[queries], None]))
        else:
            pairs = part["positives"].combine_chunks()
            anchor = np.repeat(np.arange(len(ids)), np.asarray(pairs.value_lengths()))
            pairs = pairs.flatten()
            positive = (pairs.field("vec_id").to_numpy(), pairs.field("score").to_numpy())
            # Whole numbers: low * score <= 100 * negative <= high * score.
            bounds = -(-low * positive[1] // 100), high * positive[1] // 100

            def taken(queries, rows):
                return tree.labels[rows] != labels[anchor[queries], None]
        query, score, found = best_in_tree(tree, vectors, anchor, taken, k, *bounds)
        return pa.Table.from_arrays(
            [pa.array(ids[anchor[query]]), pa.array(positive[0][query]),
             pa.array(positive[1][query]), pa.array(found), pa.array(score)], schema=RESULT)

    return run


RESULT = pa.schema([(n, pa.int64()) for n in ("anchor_id", "positive_id", "positive_score",
                                              "vec_id", "score")])


def whole_vector(embedding: str, scale: int = 256):
    """Each component as the whole number below its ``scale``-fold; null for a vector that is
    null, or has a null or non-finite component or one too large to multiply exactly."""
    scaled = F.transform(F.col(embedding).cast("array<double>"), lambda x: F.floor(x * scale))
    fits = F.forall(F.col(embedding).cast("array<double>"),
                    lambda x: F.coalesce(F.abs(x * scale) < F.lit(float(LONGEST)), F.lit(False)))
    return F.when(fits, scaled.cast("array<double>"))


def hard_negatives(anchors: DataFrame, rows: DataFrame, *, positives: int = 5, negatives: int = 10,
                   least: int = 30, most: int = 90) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Both tables have ``vec_id``, ``label`` (a whole number) and ``vector`` of whole numbers,
    as :func:`whole_vector` gives them. An anchor's positives are its ``positives`` best rows of
    the same label but itself. For each of them the ``negatives`` best rows of other labels are
    found that score from ``least`` to ``most`` per cent of it. Scores are exact inner products,
    and ties go to the smaller id.

    Rows without an id, label or vector take no part, nor do empty vectors and those of
    length 2**24 or more; repeated rows count once; vectors of another dimension are no
    candidates. Trees and anchors are dealt in groups of about a fixed size, and each pair of
    groups is a piece of work of its own.
    """
    def valid(frame: DataFrame) -> DataFrame:
        square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
        return (frame.select(F.col("vec_id").cast("bigint").alias("vec_id"),
                             F.col("label").cast("bigint").alias("label"), "vector")
                .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull()
                       & (F.size("vector") > 0) & (square < float(LONGEST) ** 2))
                .distinct())

    candidates = valid(rows).checkpoint()
    asked = valid(anchors).checkpoint()
    tree_groups = -(-candidates.count() // (TREE_ROWS * TREES_AT_ONCE)) or 1
    anchor_groups = -(-asked.count() // (ANCHORS_AT_ONCE * BLOCKS_AT_ONCE)) or 1
    trees = (candidates.repartition(tree_groups * TREES_AT_ONCE, "vec_id", "vector")
             .mapInArrow(_trees, TREE)
             .withColumn("tree_group", F.pmod(F.xxhash64("ids"), F.lit(tree_groups)).cast("int"))
             .checkpoint())

    def searched(queries: DataFrame, k: int, low: int | None, high: int | None) -> DataFrame:
        everywhere = F.explode(F.sequence(F.lit(0), F.lit(tree_groups - 1))).alias("tree_group")
        group = F.pmod(F.xxhash64("vec_id"), F.lit(anchor_groups)).cast("int")
        left = queries.select("*", group.alias("anchor_group"), everywhere)
        right = trees.select("*", F.explode(F.sequence(F.lit(0), F.lit(anchor_groups - 1)))
                             .alias("anchor_group"))
        found = (left.groupBy("anchor_group", "tree_group")
                 .cogroup(right.groupBy("anchor_group", "tree_group"))
                 .applyInArrow(_search(k, low, high), PAIR))
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    matches = (searched(asked, positives, None, None).groupBy("anchor_id")
               .agg(F.collect_list(F.struct("vec_id", "score")).alias("positives")))
    paired = asked.join(matches.withColumnRenamed("anchor_id", "vec_id"), "vec_id").checkpoint()
    return searched(paired, negatives, least, most).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
