import re
from itertools import permutations

from pyspark.sql import functions as F

from shopledger.llm import filter_audit, queries
from tests.llm.cases import documents, read

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failed(text, copy):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    return {n for n, bad in zip("ABCDE", [
        len(words) < 100, 100 * len(set(words)) < 80 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        re.search(r"[#$%&*|]", text), copy], strict=True) if bad}


def brute(documents, labels):
    """Every order run step by step over the rows."""
    first, marks = {}, {}
    for d in documents:
        text, i = d["text"] or "", float("inf") if d["doc_id"] is None else d["doc_id"]
        first[text] = min(first.get(text, i), i)
    for r in labels:
        good, toxic = marks.get(r["doc_id"], (0, 0))
        marks[r["doc_id"]] = good | (r["quality"] == 1), toxic | (r["toxic"] == 1)
    rows = []
    for d in documents:
        text, i = d["text"] or "", float("inf") if d["doc_id"] is None else d["doc_id"]
        rows.append((d["lang"] or "", failed(text, i > first[text]),
                     marks.get(d["doc_id"], (0, 0)) if d["doc_id"] is not None else (0, 0)))
    out, total = {}, {}
    for order in map("".join, permutations("ABCDE")):
        for part in {r[0] for r in rows}:
            left = [r for r in rows if r[0] == part]
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                fails = [r for r in rows if r[0] == part and name in r[1]]
                total[part, name] = total.get((part, name), 0) + len(gone)
                out[part, order, step] = [
                    len(left), len(gone), len(fails) - len(gone),
                    sum(len(r[1]) == 1 for r in fails), sum(r[2][0] for r in gone),
                    sum(r[2][1] for r in gone)]
    return {k: [*v, total[k[0], k[1][k[2] - 1]]] for k, v in out.items()}


def result(frame):
    rows = frame.collect()
    found = {(r.part, r.filter_order, r.step): [r[c] for c in COUNTS] for r in rows}
    assert len(found) == len(rows)
    return found


def test_every_order_of_a_whole_table(spark, sf0001, odd):
    for location in (sf0001, odd):
        want = brute(read(location, "documents"), read(location, "labels"))
        assert result(queries.filter_orders(spark, location)) == want


def test_odd_rows_and_clashing_names(spark, scratch):
    for number, frame in enumerate((documents(spark), documents(spark, []))):
        frame = frame.withColumnsRenamed({"key": "id", "passage": "content", "item": "failed"})
        measured, conditions = filter_audit.text_conditions(frame)
        names, folder = [*conditions, "copy"], f"{scratch}/{number}"
        filter_audit.store_failures(measured, conditions, folder, copies="copy")
        classes = filter_audit.failure_classes(frame, names, folder, part=F.lit("all"))
        audit = filter_audit.audit_orders(classes, names, orders=[names]).collect()
        assert len(audit) == (0 if number else 5)
        if not number:
            last = max(audit, key=lambda r: r.step)
            # A null text is an empty one: 3 and the row without an id repeat the text of 2.
            assert last.removed + last.redundant == 2
            assert last.kept + sum(r.removed for r in audit) == 10
