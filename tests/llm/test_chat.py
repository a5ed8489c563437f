from shopledger.llm.chat import maximal_conversations
from tests.llm.cases import read

SCHEMA = "conv_id bigint, turn bigint, role string, text string, place int, whole string"


def table(spark, rows):
    return spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)


def expected(rows):
    talks = {}
    for r in rows:
        if r[0] is not None:
            talks.setdefault(r[0], set()).add((r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
    talks = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in talks.items()}
    begun = {t[:n] for t in talks.values() for n in range(1, len(t))}
    kept = {}
    for c in sorted(talks):
        if talks[c] not in begun:
            kept.setdefault(talks[c], c)
    return {c: "".join(f"<|im_start|>{r}\n{x}<|im_end|>\n" for r, x in t) for t, c in kept.items()}


def test_snapshots_and_copies_go(spark):
    # Made-up chat turns: a log saved after each turn, a copy, another branch, odd rows.
    rows = [(1, 1, "user", "Hi"), (2, 1, "user", "Hi"), (2, 2, "assistant", "Hello"),
            (3, 1, "user", "Hi"), (3, 2, "assistant", "Hello"), (3, 3, "user", "Bye"),
            (4, 1, "user", "Hi"), (4, 2, "assistant", "Hello"), (4, 3, "user", "Bye"),
            (5, 1, "user", "Hi"), (5, 2, "assistant", "Good day"),
            (6, 7, "user", "Hi"), (6, 7, "user", "Hi"), (6, 8, None, None), (6, None, "system", ""),
            (None, 1, "user", "lost"), (8, 2, "user", "b"), (8, 2, "user", "a")]
    found = {r.conv_id: r.text for r in maximal_conversations(table(spark, rows)).collect()}
    assert found == expected(rows)
    assert set(found) == {3, 5, 6, 8}
    assert maximal_conversations(table(spark, [])).count() == 0


def test_whole_tables(spark, odd, sf001):
    for location in (odd, sf001):
        rows = [(r["conv_id"], r["turn"], r["role"], r["text"]) for r in read(location, "conversations")]
        frame = spark.read.parquet(f"{location}/conversations.parquet")
        assert {r.conv_id: r.text for r in maximal_conversations(frame).collect()} == expected(rows)
