"""Token ids of whole texts, as columns of a DataFrame.

Two kinds of vocabulary file are read: byte-level ranks (``*.tiktoken``), and the
json files of the tokenizers library that mark the ends of words and drop white space.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from unicodedata import category, normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_BPE = "word_bpe_49k.json"

# How byte-level vocabularies split a text before letters are merged.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
END_OF_TEXT = "<|endoftext|>"

BYTES_AT_ONCE = 1 << 20
BYTES_KEPT = 1 << 25  # of known words, as a Python table holds them
WORD_BYTES = 150  # that a known word takes besides its letters


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class ByteEncoder:
    """Byte-level BPE from a file of ranks; the id after the last is the end of text."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT,
                                          mergeable_ranks=ranks,
                                          special_tokens={END_OF_TEXT: len(ranks)})

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for text in texts:
            yield self.encoding.encode_to_numpy(text.as_py() or "", allowed_special="all")


def _bytes_by_letter() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary in json: printable Latin-1
    characters stand for themselves, and those from U+0100 on for the other bytes in order."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(shown))
    return dict(zip(map(chr, [*shown, *range(0x100, 0x100 + len(hidden))]), shown + hidden,
                    strict=True))


class WordEncoder:
    """Word-level BPE that ignores case and white space, from a json file whose merges
    are numbered in order.

    Letters merge by the numbers of their tokens. A space stands for the mark that ends
    a word, since no word holds one. What stands between spaces is encoded once and kept
    in a table, which is emptied once it takes about ``kept`` bytes. Batches that bring a
    special token, or characters that Python's Unicode tables don't know, go through the
    tokenizers library.
    """

    END = "</w>"
    SPACE, LETTER, NUMBER, OTHER, LINE_BREAK, UNKNOWN = range(6)
    LAST_LETTER = 0x323AF  # all code points after it count as unknown

    def __init__(self, path: str, kept: int = BYTES_KEPT):
        import tiktoken
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        byte_of = _bytes_by_letter()
        ranks = {}
        for token, rank in self.tokenizer.get_vocab(with_added_tokens=False).items():
            word = token.removesuffix(self.END)
            ranks[bytes(map(byte_of.__getitem__, word)) + b" " * (word != token)] = rank
        self.encoding = tiktoken.Encoding(os.path.basename(path), pat_str="[^ ]+ ",
                                          mergeable_ranks=ranks, special_tokens={})
        self.line_break = ranks[b"\n "]
        self.kept = kept
        self._clear()
        self.kinds = np.full(0x110000, self.UNKNOWN, np.uint8)
        self.kinds[:self.LAST_LETTER + 1] = [self._kind(chr(i))
                                             for i in range(self.LAST_LETTER + 1)]

        self.kinds[ord("\n")] = self.LINE_BREAK

    def _clear(self) -> None:
        self.codes: dict[str, int] = {}
        self.held = 0
        self.ids, self.starts = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _kind(self, letter: str) -> int:
        if letter in "\t\v\f\r\x85":
            return self.SPACE
        group = category(letter)
        if group == "Cn":
            return self.UNKNOWN
        return {"Z": self.SPACE, "L": self.LETTER, "N": self.NUMBER}.get(group[0], self.OTHER)

    def _spaced(self, text: str) -> str | None:
        """The words of a text in lower case, a space after each; None for a text with
        unknown characters.

        A word is a run of letters, one digit, a run of other characters, a line break, or
        one of the endings 's 't 'm 'd 're 've 'll.
        """
        # A capital sigma has one lower case here, also at the end of a word.
        text = normalize("NFC", text).replace("\u03a3", "\u03c3").lower()
        letters = np.frombuffer((text + "   ").encode("utf-32-le"), "<u4")
        kinds = self.kinds[letters]
        if kinds.max() == self.UNKNOWN:
            return None
        first = (kinds == self.NUMBER) | (kinds == self.LINE_BREAK)
        first[0] = True
        first[1:] |= kinds[1:] != kinds[:-1]
        marks = np.flatnonzero(first & (letters == ord("'")))
        after, second = letters[marks + 1], letters[marks + 2]
        for ending in ("s", "t", "m", "d", "re", "ve", "ll"):
            found = after == ord(ending[0])
            if len(ending) == 2:
                found &= second == ord(ending[1])
            first[marks[found] + 1] = False
            first[marks[found] + 1 + len(ending)] = True
        kept = kinds != self.SPACE
        words_begun = np.cumsum((first & kept)[kept])
        spaced = np.full(len(words_begun) + (words_begun[-1] if len(words_begun) else 0),
                         ord(" "), "<u4")
        spaced[np.arange(len(words_begun)) + words_begun - 1] = letters[kept]
        return spaced.tobytes().decode("utf-32-le")

    def _word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words that hold no line break, one after another, and each one's number."""
        joined = "\n".join([*words, ""])
        spaced = None if any(name in joined for name in self.special) else self._spaced(joined)
        if spaced is None:
            rows = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            return (np.fromiter(chain.from_iterable(rows), np.uint32),
                    np.fromiter(map(len, rows), np.int64, len(rows)))
        ids = self.encoding.encode_to_numpy(spaced)
        breaks = np.flatnonzero(ids == self.line_break)
        return ids[ids != self.line_break], np.diff(breaks, prepend=-1) - 1

    def _learn(self, words: list[str]) -> np.ndarray:
        """The codes of distinct words, new ones being added to the table."""
        codes = [*map(self.codes.get, words)]
        new = [w for w, code in zip(words, codes, strict=True) if code is None]
        if not new:
            return np.array(codes, np.int64)
        ids, sizes = self._word_ids(new)
        self.held += sum(map(len, new)) + WORD_BYTES * len(new)
        self.codes.update(zip(new, range(len(self.codes), len(self.codes) + len(new)),
                              strict=True))
        self.ids = np.concatenate([self.ids, ids])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        return np.fromiter(map(self.codes.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        split = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        codes = self._learn(words.dictionary.to_pylist())[words.indices.to_numpy()]
        starts = self.starts[codes]
        sizes = self.starts[codes + 1] - starts
        ends = np.cumsum(sizes)
        places = np.repeat(starts - (ends - sizes), sizes)
        places += np.arange(len(places))
        last_word = np.cumsum(pc.list_value_length(split).to_numpy())
        bounds = np.concatenate([[0], ends])[last_word]
        found = self.ids[places]
        if self.held > self.kept:
            self._clear()
        return iter(np.split(found, bounds[:-1]))


@lru_cache(maxsize=2)
def text_encoder(path: str) -> ByteEncoder | WordEncoder:
    return WordEncoder(path) if path.endswith(".json") else ByteEncoder(path)


def in_slices(batch: pa.RecordBatch, text: int, size: int = BYTES_AT_ONCE):
    """A batch in slices of about ``size`` bytes of text, at least one row each."""
    lengths = pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(lengths, dtype=np.int64), 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def tokenized(documents: DataFrame, path: str, end_id: int, *, id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
    """``doc_id, tokens`` for every row: the ids of its whole text and then
    ``end_id``, as unsigned 32-bit little-endian numbers in one binary value.

    A null text counts as empty and gives the end id alone. Rows keep their order
    and partition; repeated rows and null ids stay as they are.
    """
    def encode(batches):
        encoder = text_encoder(path)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for part in in_slices(batch, 1, 4 * BYTES_AT_ONCE):
                tokens = [ids.astype("<u4", copy=False).tobytes() + end
                          for ids in encoder.encode(part.column(1))]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(tokens, pa.binary())],
                                                 names=["doc_id", "tokens"])

    source = documents.select(F.col(id_col).cast("bigint").alias("doc_id"),
                              F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(encode, "doc_id bigint, tokens binary")
