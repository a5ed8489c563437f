import random

from pyspark.sql import functions as F

from shopledger.llm.line_chunks import _boundaries, line_chunks, without_shared_passages
from tests.llm.cases import documents


def sentences(seed, count):
    random.seed(seed)
    return [" ".join(f"w{random.randrange(10 ** 6)}" for _ in range(9)).capitalize() + "."
            for _ in range(count)]


def test_chunks_give_the_text_again(spark):
    rows = documents(spark)
    found = line_chunks(rows, F.col("text"), "chunks").select("text", "chunks").collect()
    for r in found:
        assert r.chunks is None if r.text is None else "".join(r.chunks) == r.text


def test_a_shared_passage_stays_once(spark):
    passage = sentences(1, 12)
    rows = []
    for i in range(40):
        own = sentences(100 + i, 8)
        rows.append((i, " ".join([*own[:i % 7], *passage, *own[i % 7:]])))
    alone = (99, " ".join(sentences(99, 20)))
    short = [(200 + i, "Same start. Same end. " + " ".join(sentences(300 + i, 5))) for i in range(5)]
    rows += [alone, *short]
    result = {r.doc_id: r.text for r in without_shared_passages(documents(spark, rows)).collect()}
    for i, text in [rows[0], alone, *short]:
        assert result[i] == text
    for i, text in rows[1:40]:
        left = sum(s in result[i] for s in passage)
        assert left <= 6
        assert all(s in result[i] for s in sentences(100 + i, 8))


def test_passages_of_short_lines(spark):
    passage = "\n".join(sentences(2, 12))
    rows = [(1, passage), (2, sentences(3, 1)[0] + "\n" + passage + "\n")]
    result = {r.doc_id: r.text for r in without_shared_passages(documents(spark, rows)).collect()}
    assert result[1] == passage
    assert len(result[2]) < 0.7 * len(rows[1][1])


def test_odd_rows(spark):
    frame = documents(spark)
    result = without_shared_passages(frame)
    assert result.columns == frame.columns
    key = lambda r: (r.doc_id is not None, r.doc_id, r.text is not None, r.text)
    assert sorted(result.collect(), key=key) == sorted(frame.collect(), key=key)
    assert without_shared_passages(documents(spark, [])).count() == 0


def test_short_passages_go_whole(spark):
    rows, passages = [], []
    for k in range(60):
        passages.append(" ".join(sentences(1000 + k, 6 + k % 6)))  # 54 to 99 words
        for i in (2 * k, 2 * k + 1):
            rows.append((i, " ".join([*sentences(2000 + i, 3 + i % 4), passages[k],
                                      *sentences(3000 + i, 3)])))
    result = {r.doc_id: r.text for r in without_shared_passages(documents(spark, rows)).collect()}
    for i, text in rows:
        assert result[i] == (text.replace(passages[i // 2] + " ", "") if i % 2 else text)


def test_passages_without_full_stops(spark):
    for end in ("", "!", "?", ":", ";"):
        lines = [s[:-1] + end for s in sentences(4, 12)]
        passage = "\n".join(lines) + "\n"
        rows = [(i, f"Own line {i}\n" + passage + f"Other line {i}\n") for i in range(5)]
        result = {r.doc_id: r.text
                  for r in without_shared_passages(documents(spark, rows)).collect()}
        assert result[0] == rows[0][1]
        assert all(result[i] == f"Own line {i}\nOther line {i}\n" for i in range(1, 5))


def test_cuts_are_all_shared_runs_of_enough_words(spark):
    random.seed(5)
    lines = [" ".join([f"w{x}"] * random.randrange(1, 15)) for x in range(12)]
    docs = [random.choices(lines, k=random.randrange(1, 30)) for _ in range(60)]
    seen, want = set(), {}
    for i, doc in enumerate(docs):
        runs = {(a, b): " ".join(doc[a:b]) for a in range(len(doc))
                for b in range(a + 2, len(doc) + 1)}
        runs = {place: run for place, run in runs.items() if run.count("w") >= 12}
        gone = {x for (a, b), run in runs.items() if run in seen for x in range(a, b)}
        seen |= set(runs.values())
        want[i] = [line for x, line in enumerate(doc) if x not in gone]
    rows = [(i, "\n".join(doc)) for i, doc in enumerate(docs)]
    result = without_shared_passages(documents(spark, rows)).collect()
    assert {r.doc_id: r.text.splitlines() for r in result} == want
    # With so few hashes nearly all stand for several texts, which only their bytes tell apart.
    result = without_shared_passages(documents(spark, rows), hash_bits=4).collect()
    assert {r.doc_id: r.text.splitlines() for r in result} == want


def test_blank_lines_marks_and_column_names(spark):
    """Made up for the test: a noncharacter in one text, lines that only hold white space, and
    columns named like those the operator works with."""
    passage = "\n \t\n".join(f"short line {i}" for i in range(10)) + "\n"
    rows = [(i, f"own words {i}\n{passage}{mark} end {i}\n", f"mongo-{i}", i)
            for i, mark in enumerate(["", "", "\uffff", " "])]
    names = ["doc_id", "text", "id", "_id", "_hash", "content", "lines", "gone", "row", "a.b"]
    frame = spark.createDataFrame(
        [(i, t, s, s, n, n, s, n, s, n) for i, t, s, n in rows],
        "doc_id bigint, text string, id string, _id string, _hash int, content int, lines string, "
        "gone int, row string, `a.b` int")
    result = sorted(without_shared_passages(frame).collect(), key=lambda r: r.doc_id)
    assert frame.columns == names and result[0].text == rows[0][1]
    for r, (i, text, s, n) in zip(result, rows, strict=True):
        assert tuple(r)[2:] == (s, s, n, n, s, n, s, n)
        assert i == 0 or r.text == text.replace(passage, "")


def test_a_passage_has_the_same_boundaries_wherever_it_stands(spark):
    passage = [" ".join(s.split()[:3]) for s in sentences(6, 40)]
    rows = [(i, "\n".join([*sentences(50 + i, i), *passage, *sentences(60 + i, 3)])) for i in range(5)]
    found = _boundaries(documents(spark, rows), {"id": F.col("doc_id")}, F.col("text"), 12).collect()
    marks = [{r.boundary for r in found if r.id == i} for i, _ in rows]
    # A chunk has four of these lines, with three places for a boundary.
    assert 12 < len(set.intersection(*marks)) < 30
