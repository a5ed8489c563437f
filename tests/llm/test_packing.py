import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from shopledger.llm import queries
from shopledger.llm.packing import Limits, pack
from shopledger.llm.tokenizer import BYTE_RANKS, tokenized, vocabulary_file
from tests.llm.cases import documents, read


def check_sequences(rows, limits=2048):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append(r)
    for pieces in sequences.values():
        at = 0
        for p in sorted(pieces, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= limits
    return {k: sum(p.length for p in v) for k, v in sequences.items()}


def test_all_ids_are_placed_once(spark, odd):
    tokenizer = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
    want = []
    for d in read(odd, "documents"):
        ids = np.array([*tokenizer.encode(d["text"] or "", add_special_tokens=False).ids, 1], "<u4")
        want.append((d["doc_id"] or -1, len(ids), zlib.crc32(ids.tobytes())))
    rows = pack(tokenized(spark.read.parquet(f"{odd}/documents.parquet"),
                          vocabulary_file(BYTE_RANKS), 1)).collect()
    filled = check_sequences(rows)
    assert all(n == 2048 or n & (n - 1) == 0 for n in filled.values())
    whole = [r for r in rows if r.length == r.doc_tokens]
    cut = defaultdict(list)
    for r in rows:
        if r.length < r.doc_tokens:
            cut[r.doc_id, r.doc_tokens].append(r)
    assert len(whole) + len(cut) <= len(want)
    found = sorted((r.doc_id or -1, r.doc_tokens, zlib.crc32(bytes(r.tokens))) for r in whole)
    assert not set(found) - set(want)
    for (_, total), pieces in cut.items():
        assert sum(p.length for p in pieces) % total == 0
    assert sum(r.length for r in rows) == sum(n for _, n, _ in want)


def test_checksums_of_cut_documents(spark, sf0001):
    tokenizer = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
    ids = {d["doc_id"]: np.array([*tokenizer.encode(d["text"], add_special_tokens=False).ids, 1],
                                 "<u4") for d in read(sf0001, "documents")}
    for r in queries.packed_documents(spark, sf0001).collect():
        piece = ids[r.doc_id][r.start:r.start + r.length]
        assert (len(piece), zlib.crc32(piece.tobytes())) == (r.length, r.ids_crc32)


def test_odd_rows(spark):
    rows = pack(tokenized(documents(spark), vocabulary_file(BYTE_RANKS), 1)).collect()
    check_sequences(rows)
    assert {r.doc_tokens for r in rows if r.doc_id is None} == {1, 6}
    assert len([r for r in rows if r.doc_id in (2, 3)]) == 2
    assert pack(tokenized(documents(spark, []), vocabulary_file(BYTE_RANKS), 1)).count() == 0


def test_limits_hold_at_once(spark):
    random = np.random.default_rng(3)
    # Made up for the test: prompts and answers as runs of ids, where the answer bears loss.
    examples = [(i, np.arange(n, dtype="<u4").tobytes(), int(n * random.random()))
                for i, n in enumerate(random.integers(1, 130, 3000).tolist())]
    examples += [(3000, b"", 0), (3001, np.arange(200, dtype="<u4").tobytes(), 0), (3002, None, None)]
    frame = spark.createDataFrame(examples, "doc_id bigint, tokens binary, loss_tokens bigint")
    limits = Limits(tokens=128, segments=4, loss_tokens=70)
    rows = pack(frame, limits, cut=False).collect()
    held = defaultdict(list)
    for r in rows:
        held[r.sequence_id].append(r)
        assert r.length == r.doc_tokens
    alone = held.pop(None)
    assert {r.doc_id for r in alone} == {i for i, t, n in examples[:-1]
                                         if len(t) > 4 * 128 or n > 70}
    for pieces in held.values():
        assert len(pieces) <= 4
        assert sum(p.length for p in pieces) <= 128
        assert sum(p.loss_tokens for p in pieces) <= 70
    assert len(rows) == len(examples)
    cut = pack(frame, limits).collect()
    assert sum(r.length for r in cut) == sum(len(t or b"") // 4 for _, t, _ in examples)
    assert sum(r.loss_tokens for r in cut) == sum(n or 0 for _, _, n in examples)
