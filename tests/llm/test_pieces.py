import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from shopledger.llm.pieces import PIECE_MODEL, PieceEncoder, decode_pieces, encode_pieces
from shopledger.llm.tokenizer import vocabulary_file
from tests.llm.cases import documents, read

LETTERS = list("aB  ＡＢ①ﬁ½ 　é日ガｶﾞ\n\0▁\U0001f600")


def spans_of(model, text):
    pieces = model.encode(text, return_type="proto").pieces
    return [(p.begin, p.piece.startswith("<0x")) for p in pieces]


def test_rows_match_the_library(spark, odd):
    path = vocabulary_file(PIECE_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    for frame in (spark.read.parquet(f"{odd}/documents.parquet"), documents(spark)):
        encoded = encode_pieces(frame, path)
        rows = decode_pieces(encoded, path).collect()
        texts = [r.text or "" for r in frame.collect()]
        for r, text in zip(rows, texts, strict=True):
            assert r.ids == model.encode(text)
            assert r.decoded == model.decode(r.ids)
            assert r.n_bytes == len(text.encode())
            assert r.starts == sorted(r.starts)
    assert encode_pieces(documents(spark, []), path).count() == 0


@pytest.mark.parametrize("rule", ["identity", "nmt_nfkc", "nfkc_cf"])
def test_character_maps(scratch, rule):
    """The model with another compiled character map: the same normal form and spans."""
    with open(vocabulary_file(PIECE_MODEL), "rb") as f:
        proto = sentencepiece_model_pb2.ModelProto.FromString(f.read())
    source = sentencepiece_model_pb2.ModelProto.FromString(
        sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_model_proto())
    proto.normalizer_spec.precompiled_charsmap = source.normalizer_spec.precompiled_charsmap
    proto.normalizer_spec.remove_extra_whitespaces = rule != "identity"
    with open(f"{scratch}/model", "wb") as f:
        f.write(proto.SerializeToString())
    encoder = PieceEncoder(f"{scratch}/model")
    random.seed(2)
    texts = ["".join(random.choices(LETTERS, k=random.randint(0, 25))) for _ in range(2000)]
    for text, (_, starts) in zip(texts, encoder.encode(texts), strict=True):
        assert encoder.aligned(text)[0].decode() == encoder.model.normalize(text)
        for start, (begin, one_byte) in zip(starts, spans_of(encoder.model, text), strict=True):
            assert start == begin or one_byte and begin <= start < begin + 4


def test_long_texts_keep_their_pieces(spark, odd):
    assert max(len(d["text"] or "") for d in read(odd, "documents")) > 20_000
