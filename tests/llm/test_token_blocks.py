import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shopledger.llm import queries
from shopledger.llm.token_blocks import pack_blocks, read_blocks, unpack_blocks, write_blocks
from shopledger.llm.tokenizer import WORD_BPE, WordEncoder, tokenized, vocabulary_file
from tests.llm.cases import documents, ordered, read

LETTERS = "ab AB re ve ll md\u1c89\U000e0041 \n\t'sxé́̀ſΣ1 2.,!#<|>　\x85\x1c\x1f\xa0日K​\0İ²½٣_"


@given(st.lists(st.integers(0, 2 ** 32 - 1) | st.integers(0, 900), max_size=700))
@settings(deadline=None)
def test_blocks_give_the_ids_again(ids):
    ids = np.array(ids, np.uint32)
    blocks = pack_blocks(ids)
    assert unpack_blocks(blocks).tolist() == ids.tolist()
    if len(ids) > 256:
        assert unpack_blocks(blocks, 1, 2).tolist() == ids[128:256].tolist()


@given(st.lists(st.text(LETTERS), min_size=1, max_size=20))
@settings(deadline=None, max_examples=300)
def test_words_are_encoded_as_in_the_whole_text(texts):
    import pyarrow as pa

    encoder = test_words_are_encoded_as_in_the_whole_text.encoder
    want = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [x.tolist() for x in encoder.encode(pa.array(texts))] == [e.ids for e in want]


test_words_are_encoded_as_in_the_whole_text.encoder = WordEncoder(vocabulary_file(WORD_BPE), 100)


@pytest.mark.parametrize("tables", ["odd", "sf0001"])
def test_read_back_in_order(spark, request, tables):
    location = request.getfixturevalue(tables)
    tokenizer = Tokenizer.from_file(vocabulary_file(WORD_BPE))
    rows, want, start = read(location, "documents"), [], 0
    result = queries.stored_token_ids(spark, location).collect()
    ids = [np.array([*tokenizer.encode(d["text"] or "", add_special_tokens=False).ids, 2], "<u4")
           for d in rows]
    for d, x in zip(rows, ids, strict=True):
        want.append((d["doc_id"], len(x), zlib.crc32(x.tobytes())))
    assert ordered((r.doc_id, r.n_tokens, r.ids_crc32) for r in result) == ordered(want)
    for r in sorted(result, key=lambda r: r.start):
        assert r.start == start
        start += r.n_tokens
    by_place = [r.doc_id for r in sorted(result, key=lambda r: r.start)]
    assert by_place == sorted(by_place, key=lambda i: (i is not None, i))


def test_odd_rows(spark, scratch):
    frame = documents(spark).orderBy("doc_id")
    tokens = tokenized(frame, vocabulary_file(WORD_BPE), 2)
    write_blocks(tokens, f"{scratch}/ids", segment_ids=100)
    want = ordered((r.doc_id, bytes(r.tokens)) for r in tokens.collect())
    assert ordered((r.doc_id, bytes(r.tokens))
                   for r in read_blocks(spark, f"{scratch}/ids").collect()) == want
    write_blocks(tokens.limit(0), f"{scratch}/none")
    assert read_blocks(spark, f"{scratch}/none").count() == 0
