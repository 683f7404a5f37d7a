"""Token counts by merging many words at once.

The words of a batch lie end to end in one array of symbols. In each round every word merges its own pair of
lowest rank, all words at the same time, until no word has a pair left; what remains are its tokens.
"""

from __future__ import annotations

import re
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

#: Stands for a space inside pieces.
SPACE = "▁"
#: Words remembered by each Python worker, and their most characters; when full, the memory starts anew.
REMEMBERED, LONGEST = 400_000, 48
#: Words of more characters are merged one by one: in a batch, each of their merges would hold up all others.
LONG = 1_000
NONE = np.iinfo(np.int64).max
#: In the place of a symbol that another has taken in.
GONE = -2


class RankSynchronousCounter:
    """Counts tokens for a byte-fallback BPE model whose pieces hold spaces only at their start."""

    def __init__(self, model: bytes):
        library = SentencePieceProcessor(model_proto=model)
        normal = [i for i in range(library.get_piece_size())
                  if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))]
        pieces = [library.id_to_piece(i) for i in sorted(normal, key=library.get_score, reverse=True)]
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("a piece of this model spans the start of a word")
        self.rank = {p: i for i, p in enumerate(pieces)}
        self.size = len(pieces)
        pairs = {}
        for piece, i in self.rank.items():
            for cut in range(1, len(piece)):
                left, right = self.rank.get(piece[:cut]), self.rank.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * self.size + right] = i
        self.pairs = pairs
        keys, merged = (np.fromiter(x, np.int64, len(pairs)) for x in (pairs.keys(), pairs.values()))
        self._fill_table(keys, merged)
        #: Merging all places of a pair at once is exact unless the new piece opens a merge of lower rank.
        opens = np.full(self.size, NONE)
        np.minimum.at(opens, keys // self.size, merged)
        np.minimum.at(opens, keys % self.size, merged)
        self.one_by_one = opens < np.arange(self.size)
        self.characters = np.full(0x110000, -1)
        self.characters[[ord(p) for p in pieces if len(p) == 1]] = [i for p, i in self.rank.items() if len(p) == 1]
        in_pieces = set("".join(pieces))
        alone = "".join(c for c in "\n\t\r" if c not in in_pieces)
        self.words = re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+|[{alone or SPACE}]")
        self.known: dict[str, int] = {}

    def texts(self, texts: list[str | None]) -> list[int]:
        split = [self.words.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        new = list({w for words in split for w in words if w not in self.known})
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = list({w for words in split for w in words})
        short = [w for w in new if len(w) <= LONG]
        self.known.update(zip(short, self.count(short)))
        self.known.update((w, self.count_long(w)) for w in new if len(w) > LONG)
        counts = [sum(map(self.known.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > LONGEST:
                del self.known[word]
        return counts

    def _fill_table(self, keys: np.ndarray, merged: np.ndarray) -> None:
        """A hash table in arrays: ``keys`` go to their slot or, where it is taken, to the next free one."""
        self.keys, self.merged = np.full(1 << 19, -1), np.full(1 << 19, NONE)
        slot = self._slot(keys)
        self.probes = 0
        while len(keys):
            self.probes += 1
            free = np.flatnonzero(self.keys[slot] < 0)
            free = free[np.unique(slot[free], return_index=True)[1]]
            self.keys[slot[free]], self.merged[slot[free]] = keys[free], merged[free]
            rest = np.delete(np.arange(len(keys)), free)
            keys, merged, slot = keys[rest], merged[rest], (slot[rest] + 1) % len(self.keys)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(45)).astype(np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols merges into, or NONE."""
        keys = np.where((left < 0) | (right < 0), -2, left * self.size + right)
        slot = self._slot(keys)
        found = np.where(self.keys[slot] == keys, self.merged[slot], NONE)
        open_ = np.flatnonzero((found == NONE) & (self.keys[slot] >= 0))
        for step in range(1, self.probes):
            at = (slot[open_] + step) % len(self.keys)
            hit = self.keys[at] == keys[open_]
            found[open_[hit]] = self.merged[at[hit]]
            open_ = open_[~hit & (self.keys[at] >= 0)]
        return found

    def count(self, words: list[str]) -> list[int]:
        """Tokens of each word; a character that the model lacks counts as its UTF-8 bytes."""
        if not words:
            return []
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols = self.characters[codes]
        cost = np.where(symbols >= 0, 1, 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF))
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        total = np.zeros(len(words), np.int64)
        rank = np.append(np.where(word[:-1] == word[1:], self._ranks(symbols[:-1], symbols[1:]), NONE), NONE)
        while len(symbols):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(word))))
            over = lowest == NONE
            total += np.bincount(word[over], cost[over], len(words)).astype(np.int64)

            place = np.flatnonzero(~over & (rank == lowest))
            place = self._apart(place, word[place], rank[place])
            symbols[place] = rank[place]
            keep = ~over
            keep[place + 1] = False
            place = (np.cumsum(keep) - 1)[place]
            symbols, cost, word, rank = symbols[keep], cost[keep], word[keep], rank[keep]
            # Only pairs beside a new symbol have changed.
            beside = np.zeros(len(symbols) + 1, bool)
            beside[place] = beside[place - 1] = True
            left = np.flatnonzero(beside[:-1])
            right = np.minimum(left + 1, len(symbols) - 1)
            same = (left < right) & (word[left] == word[right])
            rank[left] = np.where(same, self._ranks(symbols[left], symbols[right]), NONE)
        return total.tolist()

    def count_long(self, word: str) -> int:
        """The same for one word with a queue of its pairs, so that time stays in proportion to its length."""
        codes = np.frombuffer(word.encode("utf-32-le"), np.uint32)
        symbols, n = self.characters[codes].tolist(), len(codes)
        total = n + int(((codes > 0x7F).astype(int) + (codes > 0x7FF) + (codes > 0xFFFF))[np.array(symbols) < 0].sum())
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))

        def pair(i: int, j: int) -> int | None:
            return self.pairs.get(symbols[i] * self.size + symbols[j]) if symbols[i] >= 0 and symbols[j] >= 0 else None

        waiting = [(rank, i, symbols[i], symbols[i + 1]) for i in range(n - 1) if (rank := pair(i, i + 1)) is not None]
        heapify(waiting)
        while waiting:
            rank, i, left, right = heappop(waiting)
            j = after[i]
            if symbols[i] != left or j >= n or symbols[j] != right:
                continue
            symbols[i], symbols[j], after[i] = rank, GONE, after[j]
            total -= 1
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (new := pair(a, b)) is not None:
                    heappush(waiting, (new, a, symbols[a], symbols[b]))
        return total

    def _apart(self, place: np.ndarray, word: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """From the left, the places that share no symbol with the one before; only a word's first where needed."""
        first = np.append(True, word[1:] != word[:-1])[: len(place)]
        run = np.flatnonzero(np.append(True, (np.diff(place) != 1) | first[1:])[: len(place)])
        nth = np.arange(len(place)) - np.repeat(run, np.diff(np.append(run, len(place))))
        return place[(nth % 2 == 0) & (first | ~self.one_by_one[rank])]


@cache
def counter(model: bytes) -> RankSynchronousCounter:
    return RankSynchronousCounter(model)


def token_count(text: Column | str, model: bytes) -> Column:
    """Number of tokens of each whole text, without begin or end tokens; 0 for a null or empty one.

    ``model`` is the content of the model's file, so executors need no copy of it.
    """

    @F.arrow_udf(T.LongType())
    def count(texts: pa.Array) -> pa.Array:
        run, counts = counter(model).texts, []
        for at in range(0, len(texts), 500):
            counts += run(texts[at : at + 500].to_pylist())
        return pa.array(counts, pa.int64())

    return count(text)
