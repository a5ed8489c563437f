"""Nearest neighbours of a query set by a join of quantised tiles."""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.llm.vectors import usable

TILE = ("ids binary, dimension int, codes binary, scale binary, length binary, error binary, "
        "vectors binary")
TILE_ROWS = 2048
QUERY_ROWS = 1024


class Quantised:
    """A tile of vectors with their 8-bit codes and what is needed to bound errors."""

    def __init__(self, ids, vectors, codes, scale, length, error):
        self.ids, self.vectors, self.codes = ids, vectors, codes
        self.scale, self.length, self.error = scale, length, error

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> Quantised:
        exact = vectors.astype(np.float64)
        scale = np.maximum(np.abs(exact).max(axis=1) / 127, np.finfo(float).tiny)
        codes = np.rint(exact / scale[:, None])
        return cls(ids, vectors, codes.astype(np.int8), scale,
                   np.sqrt((exact ** 2).sum(axis=1)),
                   np.sqrt(((exact - codes * scale[:, None]) ** 2).sum(axis=1)))

    @classmethod
    def read(cls, tile: dict) -> Quantised:
        """The tile from the fields that ``write`` gave."""
        shape = -1, tile["dimension"]
        ids = np.frombuffer(tile["ids"], "<i8")
        single = len(tile["vectors"]) == 4 * len(ids) * tile["dimension"]
        return cls(ids, np.frombuffer(tile["vectors"], "<f4" if single else "<f8").reshape(shape),
                   np.frombuffer(tile["codes"], np.int8).reshape(shape),
                   *(np.frombuffer(tile[name], "<f8") for name in ("scale", "length", "error")))

    def write(self) -> dict:
        return {"ids": self.ids.astype("<i8").tobytes(), "dimension": self.codes.shape[1],
                "codes": self.codes.tobytes(), "scale": self.scale.tobytes(),
                "length": self.length.tobytes(), "error": self.error.tobytes(),
                "vectors": self.vectors.tobytes()}

    def factors(self) -> np.ndarray:
        """The codes in a type that multiplies fast. Products are whole numbers below 2**24 in
        up to 1,040 dimensions, which single precision holds exactly."""
        return self.codes.astype(np.float32 if self.codes.shape[1] <= 1040 else np.float64)


def _tiles(rows: int):
    def build(batches):
        for batch in batches:
            sizes = np.asarray(batch.column(1).value_lengths())
            for n in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == n))
                for start in range(0, part.num_rows, rows):
                    tile = part.slice(start, rows)
                    vectors = np.asarray(tile.column(1).flatten())
                    kind = "<f4" if vectors.dtype == np.float32 else "<f8"
                    yield pa.RecordBatch.from_pylist([Quantised.of(
                        np.asarray(tile.column(0)),
                        vectors.astype(kind).reshape(-1, n)).write()], _SCHEMA)
    return build


_SCHEMA = pa.schema([(name, pa.int32() if kind == "int" else pa.binary())
                     for name, kind in (field.split() for field in TILE.split(", "))])


def distance_bounds(queries: Quantised, rows: Quantised) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of all squared distances between a tile of queries and one of rows."""
    product = (queries.factors() @ rows.factors().T) * queries.scale[:, None] * rows.scale
    squares = queries.length[:, None] ** 2 + rows.length ** 2
    slack = (queries.error[:, None] * (rows.length + rows.error)
             + queries.length[:, None] * rows.error)
    slack = 2 * slack + 1e-9 * squares
    middle = squares - 2 * product
    return middle - slack, middle + slack


def nearest_in_tile(queries: Quantised, rows: Quantised, k: int):
    """For each query the ``(distance, id)`` of the ``k`` nearest rows but itself."""
    low, high = distance_bounds(queries, rows)
    own = queries.ids[:, None] == rows.ids
    high[own] = low[own] = np.inf
    if len(rows.ids) > k:
        reach = np.partition(high, k - 1, axis=1)[:, k - 1]
        survives = (low <= reach[:, None]) & ~own
    else:
        survives = ~own
    for q, chosen in enumerate(map(np.flatnonzero, survives)):
        gap = rows.vectors[chosen].astype(np.float64) - queries.vectors[q]
        distance = np.sqrt((gap * gap).sum(axis=1))
        best = np.lexsort((rows.ids[chosen], distance))[:k]
        yield q, zip(distance[best].tolist(), rows.ids[chosen][best].tolist(), strict=True)


def _merged(heaps: dict[int, list]) -> pa.RecordBatch:
    flat = [(q, -i, -d) for q, heap in heaps.items() for d, i in heap]
    q, i, d = zip(*flat, strict=True) if flat else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(q, pa.int64()), pa.array(i, pa.int64()), pa.array(d, pa.float64())],
        names=["query_id", "vec_id", "score"])


def _search(k: int):
    def search(batches):
        # The tiles of rows come one after another for the same tile of queries.
        tile, queries, heaps = None, None, {}
        for batch in batches:
            for at in range(batch.num_rows):
                pair = batch.slice(at, 1).to_pylist()[0]
                if pair["query"] != tile:
                    yield _merged(heaps)
                    tile, heaps = pair["query"], {}
                    queries = Quantised.read(tile)
                if pair["row"]["dimension"] != tile["dimension"]:
                    continue
                for q, near in nearest_in_tile(queries, Quantised.read(pair["row"]), k):
                    heap = heaps.setdefault(int(queries.ids[q]), [])
                    for distance, i in near:
                        # The heap's first entry is the farthest: both parts are negated.
                        if len(heap) < k:
                            heapq.heappush(heap, (-distance, -i))
                        elif (-distance, -i) > heap[0]:
                            heapq.heapreplace(heap, (-distance, -i))
                        else:
                            break
        yield _merged(heaps)
    return search


def nearest_neighbours(queries: DataFrame, rows: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query its ``k`` nearest rows.

    Both tables have ``vec_id`` and ``embedding``. ``score`` is the Euclidean
    distance in double precision; ties go to the smaller id, and a query never finds its own
    id. The result is exact. Both sides are cut into tiles, and every tile of queries
    meets every tile of rows. The product of their 8-bit codes bounds each distance;
    only rows that the bounds can't rule out are compared in full. They are compared where the
    tiles meet, so a large group of near copies never leaves its task as pairs. One
    heap per query merges what a task finds, and is emitted once the task has done with the
    query's tile.

    The pairs of tiles are dealt over a number of tasks that grows with both tables. No side
    is broadcast.

    Vectors that are null, zero, or have null or non-finite components take no part, nor do
    rows without an id; repeated rows count once; vectors of another length are no
    candidates.
    """
    def tiles(frame: DataFrame, size: int, spread: int, name: str) -> DataFrame:
        valid = (frame.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding")
                 .where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).distinct()
                 .checkpoint())
        count = -(-valid.count() // size) or 1
        # A task takes one part of each side, so parts grow with the root of the tiles.
        parts = min(count, math.isqrt(count * spread * spread))
        return (valid.repartition(parts).mapInArrow(_tiles(size), TILE)
                .select(F.struct("*").alias(name)).checkpoint())

    pairs = (tiles(queries, QUERY_ROWS, 8, "query")
             .crossJoin(tiles(rows, TILE_ROWS, 8, "row").hint("shuffle_replicate_nl")))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (pairs.mapInArrow(_search(k), "query_id bigint, vec_id bigint, score double")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
