import re

import pytest

from shopledger.llm import contamination, queries
from tests.llm.cases import documents, ordered, read

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def words_of(text):
    return WORD.findall((text or "").translate(LOWER))


def brute(texts, items, window=10):
    """``id, words, positions hit, items`` by looking up every run of words."""
    runs = {}
    for item, text in items:
        words = words_of(text)
        size = min(window, len(words))
        for start in range(len(words) - size + 1) if size else ():
            runs.setdefault(tuple(words[start:start + size]), set()).add(item)
    out = []
    for i, text in texts:
        words, hit, found = words_of(text), set(), set()
        for size in {len(r) for r in runs}:
            for start in range(len(words) - size + 1):
                held = runs.get(tuple(words[start:start + size]))
                if held:
                    hit.update(range(start, start + size))
                    found |= held
        out.append((i, len(words), sorted(hit), sorted(str(x) for x in found if x is not None)))
    return out


def rows(frame):
    return ordered((r.doc_id, r.n_words, r.hit, r["items"]) for r in frame.collect())


# Made up for the test: items of any length, some alike, and texts around and beyond them.
PASSAGE = " ".join(f"word{i}" for i in range(14))
ITEMS = [(1, PASSAGE), (2, PASSAGE.upper() + " end"), (2, "short one"), (3, None), (4, "--- ..."),
         (None, "nobody's item"), (5, "É à"), (6, "again " * 30), (7, "two lone words")]
TEXTS = [(1, PASSAGE), (2, "Before. " + PASSAGE.replace(" ", ",\n") + "! After"),
         (3, PASSAGE[:60]), (4, PASSAGE.split(" ", 5)[5]), (5, "A SHORT\tone, short"), (5, None),
         (None, "not nobody s item"), (6, "é à É À É À"), (7, "again " * 50_000), (8, ""),
         (9, "short"), (10, "one two lone"), (11, "words"), (1, PASSAGE), (12, "x" * 3_000_000)]


@pytest.mark.parametrize("at_once", [500_000, 3])
def test_every_window_is_found_where_it_stands(spark, monkeypatch, at_once):
    monkeypatch.setattr(contamination, "ROWS_AT_ONCE", at_once)
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    found = contamination.benchmark_passages(documents(spark, TEXTS), items)
    assert rows(found) == ordered(brute(TEXTS, ITEMS))
    if at_once > 3:
        assert contamination.benchmark_passages(documents(spark, []), items).count() == 0
        none = contamination.benchmark_passages(documents(spark, TEXTS), items.limit(0))
        assert {tuple(r.hit) for r in none.collect()} == {()}


def test_whole_tables(spark, sf001, odd):
    for location in (sf001, odd):
        want = brute([(r["doc_id"], r["text"]) for r in read(location, "documents")],
                     [(r["item_id"], r["text"]) for r in read(location, "benchmark")])
        found = queries.contaminated_documents(spark, location).collect()
        assert any(r.contaminated for r in found)
        assert ordered((r.doc_id, r.n_words, r.n_hit, r.n_items) for r in found) == ordered(
            (i, n, len(hit), len(items)) for i, n, hit, items in want)
