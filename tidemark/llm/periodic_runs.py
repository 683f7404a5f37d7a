"""Stretches of text that repeat with a fixed period, such as a phrase stuck in a loop.

A run is a stretch of words with smallest period q (words q apart are equal) that repeats at least four times, has at
least six words and can't be extended with that period. A table of diagonals, one for each lag, would hold the length
of the match that ends at each word and that many words earlier. It is filled sparsely, word by word: a word extends
only the diagonal of its latest earlier occurrence, and ends the one that was open before, which gives its run at once
if it got long enough.

An occurrence counts with the words before it. Lags from 2**k up to twice that are read from stretches of 2**(k+1)
words: of two diagonals open there, the longer lag is always a multiple of a shorter period, so the latest occurrence is
all that is needed, and a word repeated a million times costs no more than any other. Only stretches that occur twice
can grow, so for common text all but a few words are left out after the first steps.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Times that a period must fit into a run, and words that a run must have.
REPEATS, SHORTEST = 4, 6
#: Texts are searched together up to about so many bytes.
BLOCK = 4_000_000


def find_runs(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run, by start and period. ``text`` numbers the text of each word, ascending."""
    found = []
    longest = int(np.bincount(text).max()) if len(text) else 0
    # Stretches of ``size`` words, by their first word, that may have an equal one in the same text, and their contents.
    at, size = np.arange(len(words)), 1
    content = text.astype(np.int64) * (int(words.max(initial=0)) + 1) + words
    while len(at) and REPEATS * (size // 2) <= longest:
        order = np.argsort(content, kind="stable")
        same = content[order[1:]] == content[order[:-1]]
        earlier = np.full(len(at), -1)
        earlier[order[1:][same]] = at[order[:-1][same]]
        found.append(_closed_diagonals(at, earlier, size))
        twice = earlier >= 0
        twice[order[:-1][same]] = True
        number = np.empty(len(at), np.int64)
        number[order] = np.cumsum(np.append(0, ~same)[: len(at)])
        name = np.full(len(words) + size, -1)
        name[at[twice]] = number[twice]
        # Two that stand side by side make one of twice the size.
        at = at[twice & (name[at + size] >= 0)]
        at = at[text[at] == text[at + size]]
        content = name[at] * len(words) + name[at + size]
        size *= 2
    start, length, period = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, np.int64)] * 3
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _closed_diagonals(at: np.ndarray, earlier: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs with a period from ``size // 2`` up to ``size``, from the latest earlier occurrence of each stretch."""
    lag = at - earlier
    open_ = (earlier >= 0) & (lag >= size // 2) & (lag < size)
    at, lag = at[open_], lag[open_]
    new = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (np.diff(lag) != 0))[: len(at)])
    last = np.append(new[1:], len(at))[: len(new)] - 1
    period = lag[new]
    length = at[last] - at[new] + size + period
    enough = length >= np.maximum(SHORTEST, REPEATS * period)
    return (at[new] - period)[enough], length[enough], period[enough]


RUNS = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("runs", T.ArrayType(T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")]))),
    T.StructField("collapsed", T.StringType()),
])


def _search(texts: list[str | None]) -> list[tuple]:
    split = [(t or "").encode().split() for t in texts]
    known: dict[bytes, int] = {}
    counts = np.fromiter(map(len, split), np.int64, len(split))
    words = np.fromiter((known.setdefault(w, len(known)) for ws in split for w in ws), np.int64, int(counts.sum()))
    text = np.repeat(np.arange(len(split)), counts)
    first = np.cumsum(counts) - counts
    start, length, period = find_runs(words, text)
    owner = text[start]
    rows: list[tuple] = [(len(ws), [], None) for ws in split]
    for i, a, n, q in zip(owner.tolist(), (start - first[owner]).tolist(), length.tolist(), period.tolist()):
        rows[i][1].append({"start": a, "length": n, "period": q})
    return [(n, runs, _collapse(ws, runs)) for ws, (n, runs, _) in zip(split, rows)]


def _collapse(words: list[bytes], runs: list[dict]) -> str:
    """The words, without those that repeat a run's first period."""
    kept, at = [], 0
    # Runs overlap: a dropped stretch may begin inside another.
    for a, b in sorted((r["start"] + r["period"], r["start"] + r["length"]) for r in runs):
        kept += words[at:a]
        at = max(at, b)
    return b" ".join(kept + words[at:]).decode()


@F.arrow_udf(RUNS)
def _periodic_runs(texts: pa.Array) -> pa.Array:
    rows: list[tuple] = []
    part: list[str | None] = []
    size = 0
    for text in texts:
        part.append(text.as_py())
        size += len(part[-1] or "")
        if size > BLOCK:
            rows += _search(part)
            part, size = [], 0
    rows += _search(part)
    columns = zip(*rows) if rows else [[]] * 3
    kinds = [pa.int64(), pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])), pa.string()]
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], RUNS.names)


def periodic_runs(text: Column | str) -> Column:
    """Struct of ``n_words``, ``runs`` (``start``, ``length`` and ``period`` in words, by start and period) and ``collapsed``.

    ``collapsed`` keeps each run's first period and all words outside of runs, joined by single spaces. Words are what
    ASCII white space parts. A null, empty or blank text has no words, no runs and an empty ``collapsed``.
    """
    return _periodic_runs(text)

