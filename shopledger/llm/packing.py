"""Packing of tokenised examples into training sequences of a fixed length."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PACKED = ("doc_id bigint, start bigint, length bigint, doc_tokens bigint, loss_tokens bigint, "
          "sequence_id bigint, offset bigint, tokens binary")


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold: tokens, segments (pieces of examples, each with
    an attention mask of its own) and tokens that bear loss."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


@dataclass(slots=True)
class Piece:
    """A run of one example's tokens; the last ``loss`` of them bear loss."""

    example: int
    start: int
    length: int
    loss: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        head_loss = max(0, length - (self.length - self.loss))
        return (Piece(self.example, self.start, length, head_loss),
                Piece(self.example, self.start + length, self.length - length,
                      self.loss - head_loss))


class Packer:
    """Vector bin packing by the dot-product heuristic.

    One sequence is open at a time. Of the waiting pieces that fit, it takes the one
    whose demand vector (tokens, segments, loss tokens) has the largest dot product
    with the room left, so a piece is preferred that uses what is plentiful. Pieces
    with equal demands share one entry, so a choice looks at demands, not pieces.
    When none fits, one waiting piece is cut to fill the gap, if cutting is allowed.
    """

    def __init__(self, limits: Limits, cut: bool):
        self.limits, self.may_cut = limits, cut
        self.scale = np.array([limits.tokens, limits.loss_tokens], float) ** 2
        self.rest: Piece | None = None
        self.tokens = 0
        self._index([])

    def _index(self, pieces: list[Piece]) -> None:
        by_demand = defaultdict(list)
        for p in reversed(pieces):
            by_demand[p.length, p.loss].append(p)
        self.waiting = list(by_demand.values())
        self.demand = np.array(list(by_demand), np.int64).reshape(-1, 2)

    def add(self, pieces: list[Piece]) -> None:
        self.tokens += sum(p.length for p in pieces)
        self._index([p for group in self.waiting for p in reversed(group)] + pieces)

    def _take(self, k: int) -> Piece:
        piece = self.waiting[k].pop()
        if not self.waiting[k]:
            self.demand[k] = np.iinfo(np.int64).max // 2
        return piece

    def _best(self, room: np.ndarray) -> int | None:
        if not len(self.demand):
            return None
        fits = (self.demand <= room).all(axis=1)
        # The demand for segments is one for every piece and changes no choice.
        score = np.where(fits, self.demand @ (room / self.scale), -1.0)
        k = int(score.argmax())
        return k if fits[k] else None

    def _longest(self) -> int | None:
        left = [k for k, group in enumerate(self.waiting) if group]
        return max(left, key=lambda k: self.demand[k, 0]) if left else None

    def fill(self, capacity: int) -> list[Piece]:
        """The pieces of the next sequence, of at most ``capacity`` tokens."""
        room, placed = np.array([capacity, self.limits.loss_tokens]), []
        while room[0] > 0 and len(placed) < self.limits.segments:
            piece, self.rest = self.rest, None
            if piece is None:
                k = self._best(room)
                if k is None and self.may_cut:
                    k = self._longest()
                if k is None:
                    break
                piece = self._take(k)
            length = int(min(piece.length, room[0], piece.length - piece.loss + room[1]))
            if length < piece.length:
                piece, self.rest = piece.cut(length)
            if length or not self.rest:
                placed.append(piece)
                room -= (piece.length, piece.loss)
            if self.rest:
                break
        self.tokens -= sum(p.length for p in placed)
        return placed

    def sequences(self, final: bool):
        """Full sequences while enough tokens wait. At the end also the others:
        with cutting, in lengths that are powers of two, which need no padding."""
        while self.tokens >= self.limits.tokens:
            yield self.fill(self.limits.tokens)
        while final and (self.rest or any(self.waiting)):
            yield self.fill(1 << self.tokens.bit_length() - 1 if self.may_cut and self.tokens
                            else self.limits.tokens)


def pack(examples: DataFrame, limits: Limits = Limits(), *, cut: bool = True,
         window: int = 1 << 22) -> DataFrame:
    """Place every example in a sequence under all limits at once.

    ``examples`` has ``doc_id`` and ``tokens`` (unsigned 32-bit little-endian ids),
    and may have ``loss_tokens``: how many tokens at the end bear loss (null or no
    such column: all). Returns one row per piece: where it starts in its example, its
    length, its sequence and the offset there, and its ids.

    Each task packs its own partition, ``window`` tokens at a time, so nothing is
    shuffled and a repeated task replaces all of its sequences. With ``cut``, pieces
    may be cut to fill a sequence; without, an example stays whole, and one that is
    over a limit by itself is returned with a null sequence. An example without tokens
    gets a piece of length 0 (with a null ``tokens`` too). Repeated and null ids
    are packed like any other.
    """
    def run(batches):
        base, made = TaskContext.get().partitionId() << 33, 0
        packer = Packer(limits, cut)
        held, rows, size = {}, [], 0
        count = 0

        def place(final):
            nonlocal made, size
            for pieces in packer.sequences(final):
                offset = 0
                for p in pieces:
                    key, tokens = held[p.example]
                    rows.append((key, p.start, p.length, len(tokens) // 4, p.loss, base + made,
                                 offset, tokens[4 * p.start:4 * (p.start + p.length)]))
                    offset += p.length
                    size += 4 * p.length
                    if 4 * (p.start + p.length) == len(tokens):
                        del held[p.example]
                made += 1
                if size > 1 << 23:
                    yield _batch(rows)
                    rows.clear()
                    size = 0

        fresh, fresh_tokens = [], 0
        for batch in batches:
            for key, tokens, loss in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                tokens = tokens or b""
                n = len(tokens) // 4
                loss = n if loss is None else min(max(loss, 0), n)
                if not cut and (n > limits.tokens or loss > limits.loss_tokens):
                    rows.append((key, 0, n, n, loss, None, None, tokens))
                    size += 4 * n
                    continue
                held[count] = key, tokens
                fresh.append(Piece(count, 0, n, loss))
                fresh_tokens += n
                count += 1
                if fresh_tokens >= window or len(fresh) >= window >> 6:
                    packer.add(fresh)
                    fresh, fresh_tokens = [], 0
                    yield from place(False)
        packer.add(fresh)
        yield from place(True)
        yield _batch(rows)

    loss = F.col("loss_tokens") if "loss_tokens" in examples.columns else F.lit(None)
    return examples.select("doc_id", "tokens", loss.cast("bigint").alias("loss_tokens")) \
        .mapInArrow(run, PACKED)


PACKED_ARROW = pa.schema([(name, pa.binary() if kind == "binary" else pa.int64())
                          for name, kind in (c.split() for c in PACKED.split(", "))])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in PACKED_ARROW]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(columns, PACKED_ARROW, strict=True)],
        schema=PACKED_ARROW)
