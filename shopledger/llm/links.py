"""Shared steps of similarity joins: bounded groups of candidates, and components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP = ["key", "left_chunk", "right_chunk"]


def bounded_groups(items: DataFrame, size: int = 2048) -> DataFrame:
    """Deal the rows that share a ``key`` into groups of at most about ``2 * size``.

    A key with more than ``size`` rows is cut into chunks by the hash of ``item``, and
    each pair of chunks becomes a group of its own, so that all pairs of rows with a
    common key still meet in exactly one group and no task holds a whole hot key.
    Keys with a single row are left out. Adds ``left_chunk``, ``right_chunk`` and
    ``chunk``, the row's own, and sorts the rows of each partition by group.
    """
    counts = items.groupBy("key").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    chunks = F.ceil(F.col("_n") / F.lit(size)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1))
    return (items.join(counts, "key")
            .withColumn("_chunks", chunks)
            .withColumn("chunk", F.pmod(F.hash("item"), F.col("_chunks")))
            .select("*", other.alias("_other"))
            .withColumn("left_chunk", F.least("chunk", "_other"))
            .withColumn("right_chunk", F.greatest("chunk", "_other"))
            .drop("_n", "_chunks", "_other")
            .repartition(*GROUP).sortWithinPartitions(*GROUP, "chunk", "item"))


def whole_groups(batches: Iterator[pa.RecordBatch], rows: int = 16_384) -> Iterator[pa.Table]:
    """Sorted batches joined to tables of ``rows`` or more, each with whole groups."""
    waiting, held = [], 0
    for batch in batches:
        if held >= rows and batch.num_rows:
            last = [waiting[-1].column(c)[-1] for c in GROUP]
            same = np.ones(batch.num_rows, bool)
            for c, value in zip(GROUP, last, strict=True):
                same &= np.asarray(batch.column(c)) == value.as_py()
            end = batch.num_rows if same.all() else int(same.argmin())
            waiting.append(batch.slice(0, end))
            if end == batch.num_rows:
                continue
            yield pa.Table.from_batches(waiting)
            batch = batch.slice(end)
            waiting, held = [], 0
        waiting.append(batch)
        held += batch.num_rows
    if held:
        yield pa.Table.from_batches(waiting)


def group_sides(table: pa.Table) -> list[tuple[int, int, int]]:
    """For each group the first row, the first of its right chunk, and the end. A group
    of one chunk with itself has its middle at the end."""
    columns = [np.asarray(table.column(c)) for c in GROUP]
    new = np.ones(table.num_rows + 1, bool)
    new[1:-1] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    bounds = np.flatnonzero(new)
    right = np.asarray(table.column("chunk")) != columns[1]
    before = np.concatenate([[0], np.cumsum(right)])
    middles = bounds[1:] - (before[bounds[1:]] - before[bounds[:-1]])
    return np.stack([bounds[:-1], middles, bounds[1:]], axis=1)


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels (each row's smallest linked row) after the links ``a[i], b[i]`` are added."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels[labels] != labels).any():
            labels = labels[labels]


def components(links: DataFrame) -> DataFrame:
    """``node, root``: the smallest node reachable from each node of ``links`` (``a, b``).

    Alternating star contraction: every node hands its larger neighbours, and then
    its smaller ones, to the smallest node it knows, until nothing changes. Each step
    is a grouped minimum and a join, and long chains shrink by a constant factor, so
    no round limit is needed. Rounds are checkpointed. Links of a node with
    itself, or with null, are ignored.
    """
    def measure(stars: DataFrame):
        return stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()

    stars = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"),
                          (F.col("a") != F.col("b")).alias("_apart"))
             .where("_apart").select("a", "b").distinct().checkpoint())
    before = measure(stars)
    while before[0]:
        both = stars.union(stars.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("_low"))
        large = (both.join(low, "a").where(F.col("b") > F.col("a"))
                 .select(F.col("b").alias("a"), F.least("a", "_low").alias("b")).distinct())
        low = large.groupBy("a").agg(F.min("b").alias("_low"))
        small = large.join(low, "a").select(
            F.explode(F.array(F.struct("a", F.col("_low").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("_low").alias("b"))))
            .alias("s")).select("s.*").where("a != b").distinct()
        stars = small.checkpoint()
        after = measure(stars)
        if after == before:
            break
        before = after
    return (stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .union(stars.select("b", "b").distinct()))
