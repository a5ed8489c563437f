"""Token ids on disk in patched frame-of-reference blocks.

A table in this format has one row per segment: a run of whole documents in
``doc_id`` order, whose ids are cut into blocks of 128. Each block stores its
smallest id, and the differences to it in the least number of bits that holds
nine tenths of them. Ids that need more bits are patched from an exception list.
``starts`` tells where each block begins in ``packed``, so that one block can be
read without those before it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK = 128
SEGMENTS = ("part bigint, segment bigint, n_ids bigint, doc_ids array<bigint>, "
            "doc_lengths array<bigint>, minimums binary, widths binary, starts binary, "
            "packed binary, exception_places binary, exception_values binary")


@dataclass
class Blocks:
    """The parts of a coded segment, as they are stored."""

    n_ids: int
    minimums: np.ndarray
    widths: np.ndarray
    starts: np.ndarray
    packed: np.ndarray
    exception_places: np.ndarray
    exception_values: np.ndarray


def _bits(numbers: np.ndarray) -> np.ndarray:
    """How many bits each number needs; exact below 2**32."""
    return np.frexp(numbers.astype(np.float64))[1].astype(np.uint8)


def pack_blocks(ids: np.ndarray, coverage: float = 0.9) -> Blocks:
    """Code ids below 2**32; ``coverage`` is the share of a block its width must hold."""
    n = -(-len(ids) // BLOCK)
    grid = np.resize(ids, n * BLOCK) if len(ids) else np.empty(0, np.uint32)
    grid[len(ids):] = ids[-1] if len(ids) else 0
    grid = grid.astype(np.uint64).reshape(n, BLOCK)
    minimums = grid.min(axis=1, initial=1 << 32)
    above = grid - minimums[:, None]
    bits = _bits(above)
    rank = int(np.ceil(coverage * BLOCK)) - 1
    widths = np.partition(bits, rank, axis=1)[:, rank] if n else np.empty(0, np.uint8)
    places = np.flatnonzero(bits > widths[:, None])
    values = grid.reshape(-1)[places]
    above &= (np.uint64(1) << widths.astype(np.uint64))[:, None] - np.uint64(1)
    sizes = widths.astype(np.int64) * (BLOCK // 8)
    starts = np.cumsum(sizes) - sizes
    packed = np.zeros(int(sizes.sum()), np.uint8)
    for w in map(int, np.unique(widths[widths > 0])):
        chosen = np.flatnonzero(widths == w)
        numbers = np.ascontiguousarray(above[chosen].T)
        words = np.zeros((BLOCK * w // 64, len(chosen)), np.uint64)
        for j in range(BLOCK):
            word, shift = divmod(j * w, 64)
            words[word] |= numbers[j] << np.uint64(shift)
            if shift + w > 64:
                words[word + 1] |= numbers[j] >> np.uint64(64 - shift)
        coded = np.ascontiguousarray(words.T).astype("<u8").view(np.uint8)
        packed[starts[chosen][:, None] + np.arange(coded.shape[1])] = coded
    return Blocks(len(ids), minimums.astype("<u4"), widths, starts.astype("<u8"), packed,
                  places.astype("<u4"), values.astype("<u4"))


def unpack_blocks(b: Blocks, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of blocks ``first`` up to, without, ``last`` (default: all)."""
    last = len(b.widths) if last is None else last
    widths, starts = b.widths[first:last], b.starts[first:last].astype(np.int64)
    grid = np.zeros((last - first, BLOCK), np.uint64)
    for w in map(int, np.unique(widths[widths > 0])):
        chosen = np.flatnonzero(widths == w)
        coded = b.packed[starts[chosen][:, None] + np.arange(w * BLOCK // 8)]
        words = np.ascontiguousarray(coded.view("<u8").T)
        numbers = np.empty((BLOCK, len(chosen)), np.uint64)
        for j in range(BLOCK):
            word, shift = divmod(j * w, 64)
            numbers[j] = words[word] >> np.uint64(shift)
            if shift + w > 64:
                numbers[j] |= words[word + 1] << np.uint64(64 - shift)
        grid[chosen] = numbers.T & np.uint64((1 << w) - 1)
    ids = (grid + b.minimums[first:last, None]).astype(np.uint32).reshape(-1)
    mine = slice(*np.searchsorted(b.exception_places, [first * BLOCK, last * BLOCK]))
    ids[b.exception_places[mine].astype(np.int64) - first * BLOCK] = b.exception_values[mine]
    return ids[:b.n_ids - first * BLOCK]


def _row(part: int, segment: int, keys: list, tokens: list[bytes]) -> pa.RecordBatch:
    b = pack_blocks(np.frombuffer(b"".join(tokens), "<u4"))
    binary = lambda a: pa.array([a.tobytes()], pa.binary())
    number = lambda n: pa.array([n], pa.int64())
    longs = lambda a: pa.array([a], pa.list_(pa.int64()))
    return pa.RecordBatch.from_arrays(
        [number(part), number(segment), number(b.n_ids), longs(keys),
         longs([len(t) // 4 for t in tokens]), binary(b.minimums), binary(b.widths),
         binary(b.starts), binary(b.packed), binary(b.exception_places),
         binary(b.exception_values)],
        names=[c.split()[0] for c in SEGMENTS.split(", ")])


def write_blocks(tokens: DataFrame, path: str, segment_ids: int = 1 << 20) -> None:
    """Write ``doc_id, tokens`` rows to a new table in this format.

    The rows' partitions must be ranges of ``doc_id`` in ascending order, each sorted;
    a null id comes first. A segment closes after the document that brings it to
    ``segment_ids`` ids, so only one long document can make it much longer.
    Spark's writer commits each task's rows once, also when a task is repeated.
    """
    def code(batches):
        part, segment = TaskContext.get().partitionId(), 0
        keys, held, size = [], [], 0
        for batch in batches:
            for key, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                keys.append(key)
                held.append(ids or b"")
                size += len(held[-1]) // 4
                if size >= segment_ids:
                    yield _row(part, segment, keys, held)
                    segment, keys, held, size = segment + 1, [], [], 0
        if keys:
            yield _row(part, segment, keys, held)

    (tokens.select("doc_id", "tokens").mapInArrow(code, SEGMENTS)
     .write.option("compression", "none").parquet(path))


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, tokens`` of every document in a table of this format; ``start``
    counts the ids of all documents before it."""
    def decode(batches):
        for batch in batches:
            for row in batch.to_pylist():
                stored = {n: np.frombuffer(row[n], kind) for n, kind in (
                    ("minimums", "<u4"), ("widths", "u1"), ("starts", "<u8"), ("packed", "u1"),
                    ("exception_places", "<u4"), ("exception_values", "<u4"))}
                ids = unpack_blocks(Blocks(row["n_ids"], **stored))
                lengths = np.array(row["doc_lengths"], np.int64)
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["before"] + ends - lengths),
                     pa.array([x.tobytes() for x in np.split(ids, ends[:-1])], pa.binary())],
                    names=["doc_id", "start", "tokens"])

    segments = spark.read.parquet(path)
    # Running totals in two steps, over parts and within each, so that no window
    # holds more rows than a table has parts or a part has segments.
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    within = Window.partitionBy("part").orderBy("segment")
    places = (segments.select("part", "segment", "n_ids")
              .withColumn("in_part", F.sum("n_ids").over(within) - F.col("n_ids"))
              .join(parts, "part")
              .select("part", "segment", (F.col("part_start") + F.col("in_part")).alias("before")))
    return (segments.join(places, ["part", "segment"])
            .mapInArrow(decode, "doc_id bigint, start bigint, tokens binary"))
