"""Credentials in texts, found through a trigram index."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from shopledger.llm.tokenizer import in_slices

ALTERNATIVES = 64
BYTES_INDEXED = 1 << 18  # of text at once; the index takes some twenty times as much memory


def required_strings(pattern: str) -> list[set[str]]:
    """What every match of a regular expression must contain, in lower case: one
    string of each set.

    The parsed expression is read from left to right. Literals, small choices and optional
    characters extend the strings that may stand at this place; anything
    unbounded ends them. Sets with a string too short for a trigram are left out.
    """
    parser = re._parser

    def strings(items) -> list[set[str] | None]:
        """Sets of possible strings; None stands for a gap of any text."""
        parts: list[set[str] | None] = [{""}]

        def extend(more: set[str]) -> None:
            if parts[-1] is None:
                parts.append({""})
            joined = {a + b for a, b in product(parts[-1], more)}
            parts.append(more) if len(joined) > ALTERNATIVES else parts.__setitem__(-1, joined)

        for kind, value in items:
            name = str(kind)
            if name == "LITERAL":
                extend({chr(value).lower()})
            elif name == "IN" and len(value) <= 4 and all(str(k) == "LITERAL" for k, _ in value):
                extend({chr(v).lower() for _, v in value})
            elif name == "SUBPATTERN" or name == "BRANCH":
                branches = [strings(b) for b in (value[1] if name == "BRANCH" else [value[-1]])]
                if all(len(b) == 1 for b in branches):
                    extend(set().union(*(b[0] for b in branches)))
                elif len(branches) == 1:
                    parts.extend([None, *branches[0], None])
                else:
                    parts.append(None)
            elif name in ("MAX_REPEAT", "MIN_REPEAT"):
                least, most, body = value
                inner = strings(body)
                if (least, most) == (0, 1) and len(inner) == 1:
                    extend({"", *inner[0]})
                else:
                    parts.extend([None, *(inner if least else []), None])
            elif name != "AT":
                parts.append(None)
        return parts

    return [p for p in strings(parser.parse(pattern)) if p and min(map(len, p)) >= 3]


@dataclass(frozen=True)
class Rule:
    """A kind of secret: what it looks like, and how long a match (or one of its groups)
    must be. Shorter matches are dropped, but later ones start after them."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    any_case: bool = False

    @cached_property
    def regex(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))

    @cached_property
    def required(self) -> list[set[str]]:
        return required_strings(self.pattern)

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        for m in self.regex.finditer(text):
            if m.end(self.group) - m.start(self.group) >= self.least:
                yield m.span()


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", 12, 2, True),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    # Runs of at least the least length: the same spans as of all runs, found faster.
    Rule("hex", r"[0-9a-f]{16,}", 16),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)


class TrigramIndex:
    """Which texts of a block contain which of the trigrams that rules ask for."""

    def __init__(self, rules: Sequence[Rule]):
        strings = {s for r in rules for choice in r.required for s in choice}
        trigrams = sorted({s[i:i + 3] for s in strings for i in range(len(s) - 2)})
        self.numbers = {t: n for n, t in enumerate(trigrams, 1)}
        self.table = np.zeros(1 << 24, np.uint8 if len(trigrams) < 256 else np.uint16)
        for t, n in self.numbers.items():
            self.table[int.from_bytes(t.encode("ascii"), "big")] = n

    def candidates(self, texts: Sequence[bytes], rules: Sequence[Rule]) -> dict[str, np.ndarray]:
        """For each rule the texts that can match it: all, if it requires no trigram."""
        ends = np.cumsum([len(t) + 2 for t in texts])
        data = np.frombuffer(b"\0\0".join(texts).lower() + b"\0\0", np.uint8).astype(np.uint32)
        found = self.table[(data[:-2] << 16) | (data[1:-1] << 8) | data[2:]]
        at = np.flatnonzero(found)
        pairs = np.unique(found[at].astype(np.int64) * len(texts)
                          + np.searchsorted(ends, at, "right"))
        bounds = np.searchsorted(pairs, np.arange(len(self.numbers) + 2) * len(texts))
        postings = {t: pairs[bounds[n]:bounds[n + 1]] - n * len(texts)
                    for t, n in self.numbers.items()}

        def with_string(s: str) -> np.ndarray:
            return reduce(np.intersect1d, (postings[s[i:i + 3]] for i in range(len(s) - 2)))

        return {r.kind: reduce(np.intersect1d, (
            reduce(np.union1d, map(with_string, sorted(choice))) for choice in r.required),
            np.arange(len(texts))) for r in rules}


SPANS = "array<struct<kind:string,start:int,end:int>>"
SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                  ("end", pa.int32())]))


def find_spans(texts: pa.Array, rules: Sequence[Rule], index: TrigramIndex) -> Iterator[list]:
    """All spans of each text as ``(start, rule's number, end)``, sorted."""
    for block in in_slices(pa.RecordBatch.from_arrays([texts.fill_null("")], ["t"]), 0,
                          BYTES_INDEXED):
        strings = block.column(0).to_pylist()
        chosen = index.candidates([t.encode() for t in strings], rules)
        found = [[] for _ in strings]
        for number, rule in enumerate(rules):
            for i in chosen[rule.kind].tolist():
                found[i] += [(start, number, end) for start, end in rule.spans(strings[i])]
        yield from map(sorted, found)


def secret_spans(text: Column, rules: Sequence[Rule] = RULES) -> Column:
    """The secrets in each whole text, by start and then in the rules' order; ``start``
    and ``end`` (exclusive) count characters. A null text counts as empty.

    Each block of texts gets an inverted index of the trigrams that the rules require.
    A rule's regular expression runs on the texts that the index leaves, and on all
    texts if every match of it could do without any fixed trigram.
    """
    held = []

    @F.arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        held or held.append(TrigramIndex(rules))
        return pa.array([[(rules[n].kind, start, end) for start, n, end in spans]
                         for spans in find_spans(texts, rules, held[0])], SPANS_ARROW)

    return scan(text)


def redacted(text: Column, rules: Sequence[Rule] = RULES, mark: str = "[secret]") -> Column:
    """The text with each run of overlapping secrets replaced by ``mark``; null stays
    null."""
    held = []

    @F.arrow_udf("string")
    def replace(texts: pa.Array) -> pa.Array:
        held or held.append(TrigramIndex(rules))
        changed, new = np.zeros(len(texts), bool), []
        for i, spans in enumerate(find_spans(texts, rules, held[0])):
            if not spans:
                continue
            text, parts, done = texts[i].as_py(), [], 0
            for start, _, end in spans:
                if start >= done:
                    parts += [text[done:start], mark]
                done = max(done, end)
            changed[i] = True
            new.append("".join([*parts, text[done:]]))
        # Texts without secrets, which most are, never become Python strings all at once.
        return pc.replace_with_mask(texts, pa.array(changed), pa.array(new, texts.type)) if new else texts

    return replace(text)
