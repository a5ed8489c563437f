"""Search in the stored note index, compared with scores worked out by hand."""

import math

from shopledger.operators.note_search import build_note_index, search_notes
from shopledger.schema import spec


def index(spark, texts, out):
    notes = spark.createDataFrame([(i, 7, None, t, None) for i, t in enumerate(texts)],
                                  spec("shopper_note").schema)
    build_note_index(spark, notes, out)


def test_scores_case_and_accents(spark, scratch):
    """The texts are made up for the test. One spells its accent as a combining mark."""
    index(spark, ["Café closed", "CAFE, caf\u00e9: cafe\u0301!", "closed early today", "", None, "--"], scratch)
    found = search_notes(spark, scratch, ["closed cafe", "CAFÉ Closed cafe", "unknown", ""]).collect()
    assert {r.phrase for r in found} == {"closed cafe", "CAFÉ Closed cafe"}

    def score(times, length, held=2, notes=6, mean=8 / 6):
        return math.log(1 + (notes - held + 0.5) / (held + 0.5)) * 2.2 * times / (
            times + 0.3 + 0.9 * length / mean)

    want = sorted([(-round(2 * score(1, 2), 9), 0), (-round(score(3, 3), 9), 1), (-round(score(1, 3), 9), 2)])
    for phrase in ("closed cafe", "CAFÉ Closed cafe"):
        rows = sorted((r.rank, r.note_id, r.score) for r in found if r.phrase == phrase)
        assert [r[:2] for r in rows] == [(k, i) for k, (_, i) in enumerate(want, 1)]
        assert all(math.isclose(r[2], -s, abs_tol=2e-9) for r, (s, _) in zip(rows, want, strict=True))


def test_ties_limits_and_no_notes(spark, scratch):
    index(spark, ["same words"] * 50, f"{scratch}/1")
    found = search_notes(spark, f"{scratch}/1", ["words"], top=5).collect()
    assert [(r.rank, r.note_id) for r in sorted(found, key=lambda r: r.rank)] == [
        (k + 1, k) for k in range(5)]
    index(spark, [], f"{scratch}/2")
    assert search_notes(spark, f"{scratch}/2", ["words"]).count() == 0
