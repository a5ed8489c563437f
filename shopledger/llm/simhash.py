"""Near-duplicate texts by the Hamming distance of their fingerprints."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.llm.links import bounded_groups, components, group_sides, join_labels, whole_groups

SEED = 42
SHINGLES_AT_ONCE = 1 << 14


def fingerprint(text: str, words: int = 4) -> int:
    """The SimHash of a text's word shingles, each weighted by how often it occurs.

    Letters A-Z are lowered, words end at ASCII white space. A bit is set if it
    is set in more than half of the shingles' 64-bit hashes. A text of fewer words is one
    shingle, and one without words has the fingerprint 0.
    """
    import xxhash

    found = text.encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(words, len(found))
    starts, ends = starts[:len(found) - span + 1].tolist(), ends[span - 1:].tolist()
    counts, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for i in range(0, len(starts), SHINGLES_AT_ONCE):
        part = slice(i, i + SHINGLES_AT_ONCE)
        hashes = np.array([digest(joined[a:b], SEED) for a, b
                           in zip(starts[part], ends[part], strict=True)], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(
            axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(counts * 2 > len(starts)).tobytes(), "big", signed=True)


def fingerprint_column(text: Column, words: int = 4) -> Column:
    """``fingerprint`` of each text as a signed 64-bit number; null counts as empty."""
    @F.arrow_udf("bigint")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py() or "", words) for t in texts], pa.int64())

    return compute(text)


def close_pairs(prints: np.ndarray, sides: np.ndarray, bits: int, at_once: int = 1 << 18):
    """Pairs of rows whose fingerprints differ in at most ``bits`` bits, as index arrays.

    ``prints`` is sorted within each side of a group, so a side is a binary trie whose
    nodes are runs of rows. Pairs of nodes descend together, a level at a time;
    unlike branches cost one bit, and a pair over its budget is dropped with all
    that lies below it. At most about ``at_once`` pairs of nodes are held per level.
    """
    first, middle, end = sides.T
    alone = middle == end
    # A group with one side meets itself; sides of different chunks meet each other.
    start = np.stack([first, middle, np.where(alone, first, middle), end,
                      np.zeros_like(first)]).astype(np.int32)
    ones = {}
    stack = [(63, start)]
    while stack:
        level, nodes = stack.pop()
        a0, a1, b0, b1, cost = nodes
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        a, b = a0[single], b0[single]
        near = (np.bitwise_count(prints[a] ^ prints[b]) <= bits) & (a != b)
        yield a[near], b[near]
        nodes = nodes[:, ~single]
        if not nodes.shape[1]:
            continue
        if level < 0:
            # All bits are equal or paid for: every row of one run is near all of the other,
            # and linking each to the other run's first row joins them.
            for a0, a1, b0, b1, _ in nodes.T:
                yield np.arange(a0, a1), np.full(a1 - a0, b0)
                yield np.arange(b0, b1), np.full(b1 - b0, a0)
            continue
        if nodes.shape[1] > at_once:
            stack += [(level, part) for part in np.array_split(nodes, 2, axis=1)]
            continue
        if level not in ones:
            bit = (prints >> np.uint64(level)) & np.uint64(1)
            ones[level] = np.concatenate([[0], np.cumsum(bit, dtype=np.int32)]).astype(np.int32)
        count = ones[level]
        a0, a1, b0, b1, cost = nodes
        am, bm = a1 - (count[a1] - count[a0]), b1 - (count[b1] - count[b0])
        other = a0 != b0
        below = np.concatenate([
            np.stack([a0, am, b0, bm, cost]), np.stack([am, a1, bm, b1, cost]),
            np.stack([a0, am, bm, b1, cost + 1]),
            np.stack([am, a1, b0, bm, cost + 1])[:, other]], axis=1)
        stack.append((level - 1, below[:, (below[0] < below[1]) & (below[2] < below[3])
                                       & (below[4] <= bits)]))


def block_masks(bits: int, blocks: int) -> list[int]:
    """Masks of which at least one keeps two fingerprints equal if they differ in at
    most ``bits`` bits: all choices of ``blocks - bits`` of ``blocks`` parts."""
    edges = np.linspace(0, 64, blocks + 1).astype(int).tolist()
    parts = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(prints: DataFrame, bits: int, blocks: int) -> DataFrame:
    """``a, b``: links that join all distinct fingerprints within ``bits`` bits of each
    other, directly or through others; not every single pair."""
    def join(batches):
        for table in whole_groups(batches):
            values = np.asarray(table.column("item")).astype(np.int64)
            sides = group_sides(table)
            order = np.arange(len(values))
            # Within a side, rows come in signed order; the trie needs unsigned order.
            side = np.zeros(len(values), np.int64)
            side[sides[:, 0]] += 1
            cut = sides[:, 1] < sides[:, 2]
            side[sides[cut, 1]] += 1
            order = np.lexsort((values.view(np.uint64), np.cumsum(side)))
            values = values[order]
            labels = np.arange(len(values))
            for a, b in close_pairs(values.view(np.uint64), sides, bits):
                labels = join_labels(labels, a, b)
            linked = np.flatnonzero(labels != np.arange(len(labels)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(values[linked]), pa.array(values[labels[linked]])], names=["a", "b"])

    keys = F.array(*[F.xxhash64(F.lit(i), F.col("item").bitwiseAND(F.lit(m)))
                     for i, m in enumerate(block_masks(bits, blocks))])
    items = prints.select("item", F.explode(keys).alias("key"))
    return bounded_groups(items).mapInArrow(join, "a bigint, b bigint")


def near_duplicates(documents: DataFrame, *, words: int = 4, bits: int = 4, blocks: int = 6,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id, text_hash, root`` for every row.

    Documents are linked when their fingerprints differ in at most ``bits`` bits, and
    ``component_id`` is the smallest id reachable over links. Two such fingerprints agree
    in at least ``blocks - bits`` of ``blocks`` parts; candidates meet under those parts,
    where a trie join finds the near ones. Copies share one fingerprint
    and take part once, whatever their number. ``root`` names the component also where all
    its ids are null, and ``text_hash`` tells rows with equal ids apart.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = documents.select(F.col(id_col).cast("bigint").alias("doc_id"),
                            F.xxhash64(text).alias("text_hash"),
                            fingerprint_column(text, words).alias("item")).checkpoint()
    distinct = rows.groupBy("item").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = components(fingerprint_links(distinct.select("item"), bits, blocks))
    rooted = (distinct.join(roots, F.col("item") == F.col("node"), "left")
              .select("item", "first", F.coalesce("root", "item").alias("root")))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    hex_print = F.lower(F.lpad(F.hex("item"), 16, "0"))
    return (rows.join(rooted.join(least, "root").select("item", "root", "component_id"), "item")
            .select("doc_id", hex_print.alias("fingerprint"), "component_id", "text_hash", "root"))


def without_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """One row of each component of ``near_duplicates``: that with the smallest id, a null
    id only where there is no other. All columns stay as they are."""
    id_col, text_col = options.get("id_col", "doc_id"), options.get("text_col", "text")
    kept = (near_duplicates(documents, **options)
            .groupBy("root").agg(F.min_by(F.struct("doc_id", "text_hash"),
                                          F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash"))
                                 .alias("k"))
            .select(F.coalesce("k.doc_id", F.lit(0)).alias("_id"),
                    F.col("k.doc_id").isNull().alias("_none"), F.col("k.text_hash").alias("_hash")))
    row = {"_id": F.coalesce(F.col(id_col).cast("bigint"), F.lit(0)),
           "_none": F.col(id_col).isNull(),
           "_hash": F.xxhash64(F.coalesce(F.col(text_col).cast("string"), F.lit("")))}
    # The caller's columns stay apart from the keys in a struct, whatever their names.
    columns = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row")
    return (documents.select(columns, *[c.alias(n) for n, c in row.items()])
            .join(kept, list(row), "left_semi").dropDuplicates(list(row)).select("row.*"))
