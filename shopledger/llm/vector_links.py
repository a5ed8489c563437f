"""Near-duplicate vectors through a pivot-permutation index."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm.links import bounded_groups, components, group_sides, join_labels, whole_groups
from shopledger.llm.vectors import matrix, unit, usable

SIMILAR_ROWS = 1 << 10


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, nearest: int) -> np.ndarray:
    """The numbers of each vector's nearest pivots, nearest first."""
    similarity = vectors @ pivots.T
    nearest = min(nearest, len(pivots))
    top = np.argpartition(-similarity, nearest - 1, axis=1)[:, :nearest]
    order = np.argsort(-np.take_along_axis(similarity, top, axis=1), axis=1, kind="stable")
    return np.take_along_axis(top, order, axis=1).astype(np.int32)


def far_apart(vectors: np.ndarray, count: int, cosine: float = 0.8) -> np.ndarray:
    """The first ``count`` unit vectors whose cosine with all chosen before is below ``cosine``."""
    chosen, free = [], np.ones(len(vectors), bool)
    while len(chosen) < count and free.any():
        chosen.append(int(free.argmax()))
        free &= vectors @ vectors[chosen[-1]] < cosine
        free[chosen[-1]] = False
    return vectors[chosen]


def first_shared(a: np.ndarray, b: np.ndarray, pivots: int) -> tuple[np.ndarray, np.ndarray]:
    """For rows of ascending pivots, how many each pair shares, and the list in which
    the pair is counted: that of the two smallest shared pivots."""
    shared = (a[:, :, None] == b[:, None, :]).any(axis=2)
    one = shared.argmax(axis=1)
    rows = np.arange(len(a))
    later = shared.copy()
    later[rows, one] = False
    two = later.argmax(axis=1)
    return shared.sum(axis=1), a[rows, one].astype(np.int64) * pivots + a[rows, two]


def near_duplicate_vectors(embeddings: DataFrame, *, cosine: float = 0.95, pivots: int = 256,
                           nearest: int = 8) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row.

    Each vector is described by its ``nearest`` of ``pivots`` reference points, in order of
    nearness. An inverted list for each two pivots holds the vectors near both; two
    vectors are candidates if they share two pivots or more, and linked if their cosine
    in double precision is ``cosine`` or more. ``n_links`` counts the other rows linked
    directly, ``component_id`` is the smallest id reachable, and ``kept`` marks the row
    that has it. The pivots are at most ``pivots`` vectors of each length, drawn by hash
    and far apart: with many pivots inside one large group, its members would be near
    different ones and not meet. Every vector is indexed.

    Equal vectors are compared once, whatever their number. A vector that is null or zero,
    or has a null or non-finite component, links with nothing. Vectors of different
    lengths never link. Of rows that repeat an id each is counted.
    """
    rows = embeddings.select(F.col("vec_id").cast("bigint").alias("vec_id"),
                             F.when(usable(F.col("embedding")), F.col("embedding"))
                             .alias("embedding"))
    classes = (rows.where(F.col("embedding").isNotNull())
               .groupBy("embedding").agg(F.count(F.lit(1)).alias("copies"),
                                         F.min("vec_id").alias("first"))
               .withColumn("item", F.monotonically_increasing_id()).checkpoint())
    sample = (classes.orderBy(F.xxhash64("embedding"), "item").limit(8 * pivots)
              .select("embedding").toArrow().column(0).combine_chunks())
    lengths = np.asarray(sample.value_lengths())
    # One set of pivots for each length of vector that the sample has.
    points = {n: far_apart(unit(matrix(sample.filter(pa.array(lengths == n)))), pivots)
              for n in np.unique(lengths).tolist()}

    def describe(batches):
        for batch in batches:
            sizes = np.asarray(batch.column("embedding").value_lengths())
            for n in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == n))
                reference = points.get(n, np.eye(1, n))
                found = np.sort(nearest_pivots(unit(matrix(part.column("embedding"))), reference,
                                               nearest), axis=1)
                pairs = list(combinations(range(found.shape[1]), 2)) or [(0, 0)]
                keys = np.stack([found[:, a].astype(np.int64) * pivots + found[:, b]
                                 for a, b in pairs], axis=1) + n * pivots * pivots
                for column in keys.T:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column), part.column("item"), part.column("copies"),
                         part.column("embedding"), pa.array(list(found), pa.list_(pa.int32()))],
                        names=["key", "item", "copies", "embedding", "near"])

    def join(batches):
        for table in whole_groups(batches):
            items, copies = (np.asarray(table.column(c)) for c in ("item", "copies"))
            keys, lists = np.asarray(table.column("key")), table.column("embedding").combine_chunks()
            near = table.column("near").combine_chunks()
            links, labels = np.zeros(len(items), np.int64), np.arange(len(items))
            for start, middle, end in group_sides(table):
                alone = middle == end
                left = unit(matrix(lists[start:middle]))
                right = left if alone else unit(matrix(lists[middle:end]))
                shift = start if alone else middle
                for i in range(0, len(left), SIMILAR_ROWS):
                    a, b = np.nonzero(left[i:i + SIMILAR_ROWS] @ right.T >= cosine)
                    a, b = a + i + start, b + shift
                    if alone:
                        a, b = a[a < b], b[a < b]
                    for k in range(0, len(a), 1 << 16):
                        x, y = a[k:k + (1 << 16)], b[k:k + (1 << 16)]
                        both = matrix(near[start:end]).astype(np.int32)
                        shared, home = first_shared(both[x - start], both[y - start], pivots)
                        here = (home == keys[start] % (pivots * pivots)) | (shared < 2)
                        x, y = x[here], y[here]
                        np.add.at(links, x, copies[y])
                        np.add.at(links, y, copies[x])
                        labels = join_labels(labels, x, y)
            linked = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays(
                [pa.array(items[linked]), pa.array(links[linked]), pa.array(items[labels[linked]])],
                names=["a", "links", "b"])

    indexed = classes.select("item", "copies", "embedding").mapInArrow(
        describe, "key bigint, item bigint, copies bigint, embedding array<float>, near array<int>")
    found = bounded_groups(indexed).mapInArrow(join, "a bigint, links bigint, b bigint").checkpoint()
    links = found.groupBy(F.col("a").alias("item")).agg(F.sum("links").alias("links"))
    rooted = (classes.select("embedding", "item", "copies", "first")
              .join(components(found.select("a", "b")), F.col("item") == F.col("node"), "left")
              .withColumn("root", F.coalesce("root", "item")).drop("node"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    known = (rooted.join(least, "root").join(links, "item", "left")
             .select("embedding", "component_id",
                     (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    return (rows.join(known, "embedding", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
