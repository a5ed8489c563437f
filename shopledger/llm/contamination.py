"""Passages of benchmark items in documents, found by a prefix-filtered join.

An item is cut into windows of some words. To hold a window a document must hold all of
its shingles, so it is enough to look for the rarest one. Where that stands in a
document, its place in the window says where the window would start and end; if this lies
within the document, the words there are compared with the window's.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm.tokenizer import in_slices

SHINGLE = 3
WINDOW_WORDS = 10
BYTES_AT_ONCE = 1 << 20
ROWS_AT_ONCE = 500_000

# ASCII letters in lower case; a word's bytes are digits, a to z, and all beyond ASCII.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
IN_WORD = np.zeros(256, bool)
IN_WORD[ord("0"):ord("9") + 1] = IN_WORD[ord("a"):ord("z") + 1] = IN_WORD[128:] = True

ODD = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(ODD), -1, 1 << 64))


def _running(values: np.ndarray) -> np.ndarray:
    """Sums of all values before each place, modulo 2**64."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    return sums


class Words:
    """The words of some texts, with hashes of any run of them.

    A run's hash is a polynomial in an odd number modulo 2**64: running sums hold it
    for all runs at once, and powers of the inverse move it to the origin.
    """

    def __init__(self, texts: pa.Array):
        texts = texts.fill_null("").cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:][:len(texts) + 1]
        size = int(offsets[-1] - offsets[0])
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:][:size]
        self.bytes = LOWER[data]
        inside = np.concatenate([[False], IN_WORD[self.bytes], [False]])
        bounds = offsets - offsets[0]
        first = inside[1:-1] & ~inside[:-2]
        last = inside[1:-1] & ~inside[2:]
        edges = bounds[:-1][bounds[:-1] < bounds[1:]]  # texts with bytes
        first[edges] = inside[1:-1][edges]
        last[edges[1:] - 1] = inside[1:-1][edges[1:] - 1]
        self.start, self.stop = np.flatnonzero(first), np.flatnonzero(last) + 1
        #: Which words belong to a text: ``of[i]`` up to ``of[i + 1]``.
        self.of = np.searchsorted(self.start, bounds)
        powers, back = self._powers(size)
        sums = _running((self.bytes + np.uint64(1)) * powers[:size])
        single = (sums[self.stop] - sums[self.start]) * back[self.start]
        single ^= single >> np.uint64(29)
        self.sums = _running(single * powers[:len(single)])
        self.back = back

    @staticmethod
    def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
        def of(base):
            out = np.full(size + 1, base, np.uint64)
            out[0] = 1
            return np.cumprod(out, dtype=np.uint64)
        return of(ODD), of(INVERSE)

    def hashes(self, start: np.ndarray, length) -> np.ndarray:
        """The hashes of runs of words, given their first words and lengths."""
        runs = (self.sums[start + length] - self.sums[start]) * self.back[start]
        return (runs ^ (runs >> np.uint64(32))) * ODD

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """All runs of ``length`` words, some reaching into the next text, by first word."""
        start = np.arange(max(len(self.start) - length + 1, 0))
        return start, self.hashes(start, length)

    def digest(self, start: int, length: int) -> bytes:
        """A digest of the words themselves, a space between them."""
        return blake2b(b" ".join(self.bytes[a:b].tobytes() for a, b in zip(
            self.start[start:start + length].tolist(), self.stop[start:start + length].tolist(),
            strict=True)), digest_size=16).digest()


def item_windows(items: DataFrame, window: int, *, id_col: str, text_col: str) -> DataFrame:
    """``item, words, digest, shingles``: every run of ``window`` words of each item, or all
    its words if there are fewer. Items without words have none."""
    def cut(batches):
        for batch in batches:
            for part in in_slices(batch, 1, BYTES_AT_ONCE):
                words, rows = Words(part.column(1)), []
                for item, a, b in zip(part.column(0).to_pylist(), words.of[:-1].tolist(),
                                      words.of[1:].tolist(), strict=True):
                    size = min(window, b - a)
                    length = min(SHINGLE, size)
                    for start in range(a, b - size + 1) if size else ():
                        places = np.arange(start, start + size - length + 1)
                        rows.append((item, size, words.digest(start, size),
                                     words.hashes(places, length).view(np.int64).tolist()))
                if rows:
                    item, size, digest, shingles = map(list, zip(*rows, strict=True))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(item, pa.string()), pa.array(size, pa.int32()),
                         pa.array(digest, pa.binary()), pa.array(shingles, pa.list_(pa.int64()))],
                        names=["item", "words", "digest", "shingles"])

    return (items.select(F.col(id_col).cast("string").alias("item"),
                         F.col(text_col).cast("string").alias("text"))
            .mapInArrow(cut, "item string, words int, digest binary, shingles array<bigint>")
            .distinct())


def _blocks(rows: DataFrame, key: str, size: int) -> Iterator[pa.Table]:
    """The rows in blocks of about ``size``, all rows with a key in the same one."""
    count = -(-rows.count() // size) or 1
    for block in range(count):
        yield rows.where(F.pmod(F.xxhash64(key, F.lit(1)), F.lit(count)) == block).toArrow()


class Lookup:
    """Places of hashes in a sorted list. A table of their leading bits rules most out."""

    def __init__(self, sorted_hashes: np.ndarray):
        self.hashes = sorted_hashes
        self.leading = np.zeros(1 << 20, bool)
        self.leading[sorted_hashes >> np.uint64(44)] = True

    def held(self, hashes: np.ndarray) -> np.ndarray:
        """The positions of those hashes that are in the list."""
        maybe = np.flatnonzero(self.leading[hashes >> np.uint64(44)])
        at = np.searchsorted(self.hashes, hashes[maybe])
        at[at == len(self.hashes)] = 0
        return maybe[self.hashes[at] == hashes[maybe]] if len(self.hashes) else maybe[:0]


def shingle_counts(documents: DataFrame, shingles: DataFrame, text_col: str = "text"
                   ) -> DataFrame:
    """``shingle, found``: how often each of the given ``shingle, length`` stands in all texts.
    Those that no text holds are left out."""
    def counter(block: pa.Table):
        wanted = {n: np.sort(block.filter(pa.compute.equal(block["length"], n))["shingle"]
                             .to_numpy().view(np.uint64))
                  for n in block["length"].unique().to_pylist()}

        def count(batches):
            lookups = {n: Lookup(h) for n, h in wanted.items()}
            totals = {n: np.zeros(len(h), np.int64) for n, h in wanted.items()}
            for batch in batches:
                for part in in_slices(batch, 0, BYTES_AT_ONCE):
                    words = Words(part.column(0))
                    for n, lookup in lookups.items():
                        _, hashes = words.shingles(n)
                        found = hashes[lookup.held(hashes)]
                        totals[n] += np.bincount(np.searchsorted(lookup.hashes, found),
                                                 minlength=len(lookup.hashes))
            for n, total in totals.items():
                some = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(wanted[n][some].view(np.int64)), pa.array(total[some])],
                    names=["shingle", "found"])
        return count

    texts = documents.select(F.col(text_col).cast("string").alias("text"))
    parts = [texts.mapInArrow(counter(block), "shingle bigint, found bigint")
             for block in _blocks(shingles, "shingle", ROWS_AT_ONCE)]
    counted = parts[0]
    for part in parts[1:]:
        counted = counted.unionByName(part)
    return counted.groupBy("shingle").agg(F.sum("found").alias("found"))


def prefixed(windows: DataFrame, documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``item, words, digest, shingle, place``: each window with its rarest shingle and where
    that begins. Windows with a shingle that no text holds can't occur and are left out."""
    at = windows.select("item", "words", "digest", F.posexplode("shingles").alias(
        "place", "shingle"))
    shingles = at.select("shingle", F.least("words", F.lit(SHINGLE)).alias("length")).distinct()
    counts = shingle_counts(documents, shingles, text_col)
    best = F.min(F.struct(F.coalesce("found", F.lit(0)).alias("found"), "place", "shingle"))
    return (at.join(counts, "shingle", "left").groupBy("item", "words", "digest")
            .agg(best.alias("best")).where("best.found > 0")
            .select("item", "words", "digest", "best.shingle", "best.place"))


class Windows:
    """A block of windows with their rarest shingles, to be looked for in texts."""

    def __init__(self, block: pa.Table):
        block = block.sort_by("shingle")
        shingle = block["shingle"].to_numpy().view(np.uint64)
        order = np.argsort(shingle, kind="stable")
        self.shingle = shingle[order]
        self.words = block["words"].to_numpy()[order].astype(np.int64)
        self.place = block["place"].to_numpy()[order].astype(np.int64)
        self.digest = block["digest"].take(pa.array(order)).to_pylist()
        self.item = block["item"].take(pa.array(order)).to_pylist()
        self.lookups = {n: Lookup(np.unique(self.shingle[np.minimum(self.words, SHINGLE) == n]))
                        for n in np.unique(np.minimum(self.words, SHINGLE)).tolist()}

    def occurrences(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """``text, first word, window`` of every window that a text holds."""
        for length, lookup in self.lookups.items():
            _, hashes = words.shingles(length)
            found = lookup.held(hashes)
            low = np.searchsorted(self.shingle, hashes[found], "left")
            many = np.searchsorted(self.shingle, hashes[found], "right") - low
            ends = np.cumsum(many)
            window = np.repeat(low - (ends - many), many) + np.arange(many.sum())
            at = np.repeat(found, many)
            text = np.searchsorted(words.of, at, "right") - 1
            start = at - self.place[window]
            fits = ((np.minimum(self.words[window], SHINGLE) == length) & (start >= words.of[text])
                    & (start + self.words[window] <= words.of[text + 1]))
            known: dict[tuple[int, int], bytes] = {}
            for t, s, w in zip(text[fits].tolist(), start[fits].tolist(), window[fits].tolist(),
                               strict=True):
                run = s, int(self.words[w])
                if run not in known:
                    known[run] = words.digest(*run)
                if known[run] == self.digest[w]:
                    yield t, s, w


FOUND = "doc_id bigint, text string, n_words bigint, hit array<int>, items array<string>"


def _finder(block: pa.Table, last: bool):
    def find(batches):
        windows = Windows(block)
        for batch in batches:
            for part in in_slices(batch, 1, BYTES_AT_ONCE):
                words = Words(part.column(1))
                hit, items = part.column(3).to_pylist(), part.column(4).to_pylist()
                new: dict[int, tuple[set, set]] = {}
                for t, s, w in windows.occurrences(words):
                    at, named = new.setdefault(t, (set(hit[t]), set(items[t])))
                    at.update(range(s - int(words.of[t]),
                                    s - int(words.of[t]) + int(windows.words[w])))
                    if windows.item[w] is not None:
                        named.add(windows.item[w])
                for t, (at, named) in new.items():
                    hit[t], items[t] = sorted(at), sorted(named)
                text = pa.nulls(len(part), pa.string()) if last else part.column(1)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), text, pa.array(np.diff(words.of), pa.int64()),
                     pa.array(hit, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))],
                    names=["doc_id", "text", "n_words", "hit", "items"])
    return find


def benchmark_passages(documents: DataFrame, items: DataFrame, *, window: int = WINDOW_WORDS,
                       id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, hit, items`` for every document: the positions of its words that
    stand in a window of an item, and the ids of those items as sorted text.

    Words are runs of ASCII letters and digits and of all characters beyond ASCII, in lower
    case as far as ASCII goes. A null text has no words. An item without an id is looked
    for, but not named; one that repeats counts once. Documents keep repeated rows.

    Windows go to the tasks in blocks of a fixed number of rows, whatever the number of
    items. If there are several blocks, the documents are read once for each.
    """
    windows = item_windows(items, window, id_col=item_col, text_col=item_text_col).checkpoint()
    prefixes = prefixed(windows, documents, text_col).checkpoint()
    found = documents.select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"),
        F.lit(0).cast("bigint").alias("n_words"), F.array().cast("array<int>").alias("hit"),
        F.array().cast("array<string>").alias("items"))
    blocks = -(-prefixes.count() // ROWS_AT_ONCE) or 1
    for number, block in enumerate(_blocks(prefixes, "digest", ROWS_AT_ONCE), 1):
        last = number == blocks
        found = found.mapInArrow(_finder(block, last), FOUND)
        if not last:
            found = found.checkpoint()
    return found.drop("text")
