"""SentencePiece encoding that keeps each piece's place in the original text."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm.tokenizer import in_slices

PIECE_MODEL = "piece_bpe_32k.model"
SPACE = "▁".encode()  # how a model writes a space


class CharacterMap:
    """A compiled character map: a double-array trie whose leaves point to replacements.

    The bytes hold the trie's size, its 32-bit units, and then the replacements,
    each ended by a zero byte.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size:]
        self.heads = np.array([self._child(self._base(0), b) is not None for b in range(256)]) \
            if self.units else np.zeros(256, bool)

    def _base(self, node: int) -> int:
        unit = self.units[node]
        return node ^ ((unit >> 10) << ((unit & (1 << 9)) >> 6))

    def _child(self, base: int, byte: int) -> int | None:
        node = base ^ byte
        found = node < len(self.units) and self.units[node] & ((1 << 31) | 0xFF) == byte
        return node if found and byte else None

    def longest(self, text: bytes, start: int) -> tuple[int, bytes] | None:
        """The end of the longest mapped prefix at ``start``, and its replacement."""
        base, found = self._base(0), None
        for end in range(start, len(text)):
            node = self._child(base, text[end])
            if node is None:
                break
            base = self._base(node)
            if self.units[node] >> 8 & 1:
                found = end + 1, self.units[base] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.replacements[found[1]:self.replacements.index(0, found[1])]


class PieceEncoder:
    """Encodes texts with a SentencePiece model and finds the pieces' byte spans."""

    def __init__(self, path: str):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        proto = sentencepiece_model_pb2.ModelProto.FromString(self.model.serialized_model_proto())
        self.spec = proto.normalizer_spec
        self.map = CharacterMap(self.spec.precompiled_charsmap)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.sizes = np.array([1 if p.type == kinds.BYTE else len(p.piece.encode())
                               for p in proto.pieces])
        self.spaces = np.array([p.piece.count(SPACE.decode()) for p in proto.pieces])
        self.unknown = proto.trainer_spec.unk_id

    def aligned(self, text: str) -> tuple[bytes, np.ndarray]:
        """The text as the model sees it, and the original byte each of its bytes
        comes from, with the original's length at the end."""
        raw = np.frombuffer(text.encode(), np.uint8)
        chunks, origins, done = [], [], 0
        heads = np.flatnonzero(self.map.heads[raw]) if self.map.units else ()
        data = raw.tobytes() if len(heads) else b""
        for start in heads:
            if start < done or (hit := self.map.longest(data, int(start))) is None:
                continue
            chunks += [raw[done:start], np.frombuffer(hit[1], np.uint8)]
            origins += [np.arange(done, start), np.full(len(hit[1]), start)]
            done = hit[0]
        seen = np.concatenate([*chunks, raw[done:]])
        origin = np.concatenate([*origins, np.arange(done, len(raw))])
        if self.spec.remove_extra_whitespaces:
            space = seen == 0x20
            keep = ~(space & np.concatenate([[True], space[:-1]]))
            if len(keep) and (inner := np.flatnonzero(~space)).size:
                keep[inner[-1] + 1:] = False
            seen, origin = seen[keep], origin[keep]
        if self.spec.escape_whitespaces:
            space = seen == 0x20
            widths = np.where(space, len(SPACE), 1)
            seen, origin = np.repeat(seen, widths), np.repeat(origin, widths)
            seen[np.repeat(space, widths)] = np.tile(np.frombuffer(SPACE, np.uint8), space.sum())
        data = seen.tobytes()
        while self.spec.remove_extra_whitespaces and data.endswith(SPACE):
            data = data[:-len(SPACE)]
        seen, origin = seen[:len(data)], origin[:len(data)]
        if self.spec.add_dummy_prefix and len(seen):
            seen = np.concatenate([np.frombuffer(SPACE, np.uint8), seen])
            origin = np.concatenate([np.full(len(SPACE), origin[0]), origin])
        return seen.tobytes(), np.append(origin, len(raw))

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of each text, and the original byte at which each piece starts."""
        for text, found in zip(texts, self.model.encode(texts, num_threads=1), strict=True):
            ids = np.array(found, np.int32)
            if (ids == self.unknown).any():
                pieces = self.model.encode(text, return_type="proto").pieces
                sizes = np.array([len(p.surface.encode()) for p in pieces])
                yield ids, np.cumsum(sizes) - sizes
                continue
            sizes = self.sizes[ids]
            if self.map.units or self.spec.remove_extra_whitespaces or SPACE.decode() in text:
                yield ids, self.aligned(text)[1][np.cumsum(sizes) - sizes]
                continue
            # Only spaces change their length, and one is put before the text.
            sizes = sizes - (len(SPACE) - 1) * self.spaces[ids]
            starts = np.cumsum(sizes) - sizes - self.spec.add_dummy_prefix
            yield ids, np.maximum(starts, 0)


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def encode_pieces(documents: DataFrame, path: str, *, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``doc_id, ids, starts, n_bytes`` for every row: the pieces of its whole text, the
    byte of the original UTF-8 text at which each starts, and the text's length.

    A piece ends where the next one starts. Pieces made of one normalised
    character share its start. A null text counts as empty and has no pieces.
    """
    def encode(batches):
        encoder = piece_encoder(path)
        for batch in batches:
            for part in in_slices(batch, 1, 1 << 21):
                texts = part.column(1).fill_null("").to_pylist()
                ids, starts = zip(*encoder.encode(texts), strict=True)
                offsets = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x), pa.int32()))
                         for x in (ids, starts)]
                sizes = pa.array([len(t.encode()) for t in texts], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), *lists, sizes],
                                                 names=["doc_id", "ids", "starts", "n_bytes"])

    source = documents.select(F.col(id_col).cast("bigint").alias("doc_id"),
                              F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(encode, "doc_id bigint, ids array<int>, starts array<int>, "
                                     "n_bytes bigint")


def decode_pieces(encoded: DataFrame, path: str) -> DataFrame:
    """The rows of ``encode_pieces`` with ``decoded``, the text that the ids stand for."""
    def decode(batches):
        model = piece_encoder(path).model
        for batch in batches:
            ids = batch.column("ids")
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [model.decode(x) for x in ids.slice(start, 256).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 names=[*batch.schema.names, "decoded"])

    schema = ", ".join(f"{name} {kind}" for name, kind in encoded.dtypes)
    return encoded.mapInArrow(decode, f"{schema}, decoded string")
