"""Byte-pair encoding by forced boundaries.

A merge can only join bytes that stand side by side inside some vocabulary token. Where two neighbouring bytes
do so in no token, the text can be cut and both fragments encoded on their own; joining their ids gives the ids
of the whole. White space is such a place for a vocabulary that drops it, so texts fall apart into words, which
repeat, and words into fragments.
"""

from __future__ import annotations

import heapq
import json
import math
import re
import struct
from functools import cache

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

#: Words, and pieces of words, remembered by each Python worker, and their most characters; when full, the memory starts anew.
REMEMBERED, LONGEST = 400_000, 48

ENCODED = T.StructType([
    T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType()),
])


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


SHOWN = dict(enumerate(byte_alphabet()))


class Ranks(dict):
    """Rank of each merge; pairs that don't merge come last."""

    def __missing__(self, pair: tuple[str, str]) -> float:
        return math.inf


def remembered(memory: dict, key: bytes | str, value: tuple[bytes, str]) -> tuple[bytes, str]:
    """``value``, kept in ``memory`` if ``key`` is short."""
    if len(key) <= LONGEST:
        if len(memory) >= REMEMBERED:
            memory.clear()
        memory[key] = value
    return value


class ForcedBoundaryEncoder:
    """Encodes as the tokenizer file says, for vocabularies with word ends whose tokens hold no white space."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        library = Tokenizer.from_str(tokenizer_json)
        self.normalize = library.normalizer.normalize_str
        self.split = library.pre_tokenizer.pre_tokenize_str
        self.latin = self._latin_splitter(spec)
        self.ids = spec["model"]["vocab"]
        self.end = spec["model"]["end_of_word_suffix"]
        self.ranks = Ranks((tuple(m), i) for i, m in enumerate(spec["model"]["merges"]))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.joined = {p for token in self.ids for p in zip(token.removesuffix(self.end), token.removesuffix(self.end)[1:])}
        self.words: dict[bytes, tuple[bytes, str]] = {}
        self.known: dict[str, tuple[bytes, str]] = {}

    def text(self, text: str | None) -> tuple[bytes, str]:
        """The ids as little-endian unsigned 32-bit integers, and the text they decode to."""
        found = [self.words.get(w) or self.word(w) for w in (text or "").encode().split()]
        return b"".join([ids for ids, _ in found]), " ".join([shown for _, shown in found if shown])

    def word(self, word: bytes) -> tuple[bytes, str]:
        found = []
        for part in self.specials.split(word.decode()):
            if part in self.special:
                found.append((struct.pack("<I", self.special[part]), part))
            else:
                found += [self.known.get(p) or self.piece(p) for p in self.pieces(part)]
        got = b"".join([ids for ids, _ in found]), " ".join([shown for _, shown in found])
        return remembered(self.words, word, got)

    def _latin_splitter(self, spec: dict) -> regex.Pattern | None:
        """The file's own split pattern, if it lower-cases and splits by one: then Latin words need no library call."""
        kinds = [n["type"] for n in spec["normalizer"].get("normalizers", [])]
        first = spec["pre_tokenizer"].get("pretokenizers", [{}])[0]
        if kinds == ["NFC", "Replace", "Lowercase"] and first.get("type") == "Split" and first["invert"]:
            return regex.compile(first["pattern"]["Regex"])
        return None

    def pieces(self, word: str) -> list[str]:
        """What the file's normalizer and splitter make of a word, in the byte alphabet."""
        if not word:
            return []
        if self.latin and max(word) < "\u0250" and word.isprintable():
            return [p if p.isascii() else p.encode().decode("latin-1").translate(SHOWN) for p in self.latin.findall(word.lower())]
        return [piece for piece, _ in self.split(self.normalize(word))]

    def piece(self, piece: str) -> tuple[bytes, str]:
        cuts = [i for i, pair in enumerate(zip(piece, piece[1:]), 1) if pair not in self.joined]
        tokens = []
        for a, b in zip([0, *cuts], [*cuts, len(piece)]):
            symbols = list(piece[a:b])
            if b == len(piece):
                symbols[-1] += self.end
            tokens += self.merge(symbols)
        return remembered(self.known, piece, (struct.pack(f"<{len(tokens)}I", *map(self.ids.__getitem__, tokens)), " ".join(tokens)))

    def merge(self, symbols: list[str]) -> list[str]:
        """Merge the pair of lowest rank, leftmost first, until none is left."""
        if len(symbols) > 100:
            return self.merge_long(symbols)
        rank = self.ranks.__getitem__
        ranks = [rank(pair) for pair in zip(symbols, symbols[1:])]
        while ranks and (lowest := min(ranks)) < math.inf:
            i = ranks.index(lowest)
            symbols[i] += symbols.pop(i + 1)
            ranks.pop(i)
            if i:
                ranks[i - 1] = rank((symbols[i - 1], symbols[i]))
            if i < len(ranks):
                ranks[i] = rank((symbols[i], symbols[i + 1]))
        return symbols

    def merge_long(self, symbols: list[str]) -> list[str]:
        """The same with a queue of pairs, so that time stays in proportion to length."""
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        waiting: list[tuple[int, int, str, str]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(symbols):
                pair = (symbols[i], symbols[after[i]])
                if pair in self.ranks:
                    heapq.heappush(waiting, (self.ranks[pair], i, *pair))

        for i in range(len(symbols) - 1):
            offer(i)
        while waiting:
            _, i, left, right = heapq.heappop(waiting)
            j = after[i]
            if symbols[i] != left or j >= len(symbols) or symbols[j] != right:
                continue
            symbols[i], symbols[j], after[i] = left + right, "", after[j]
            if after[i] < len(symbols):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [s for s in symbols if s]


@cache
def encoder(tokenizer_json: str) -> ForcedBoundaryEncoder:
    return ForcedBoundaryEncoder(tokenizer_json)


def encode_and_decode(text: Column | str, tokenizer_json: str) -> Column:
    """Struct of ``n_tokens``, ``ids`` and ``decoded`` for each text; a null text counts as empty.

    ``tokenizer_json`` is the content of the tokenizer's file, so executors need no copy of it. ``ids`` holds
    little-endian unsigned 32-bit integers. Texts are taken whole, however long.
    """

    @F.arrow_udf(ENCODED)
    def encode(texts: pa.Array) -> pa.Array:
        run = encoder(tokenizer_json).text
        rows = [run(t.as_py()) for t in texts]
        ids, decoded = pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())
        counts = pa.array([len(r[0]) // 4 for r in rows], pa.int64())
        return pa.StructArray.from_arrays([counts, ids, decoded], ENCODED.names)

    return encode(text)
