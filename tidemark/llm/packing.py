"""Packs tokenised documents into sequences of fixed length by linear grouping.

Only the number of pieces of each length is needed to plan: a table no longer than a sequence, whatever the size of
the corpus. The longer pieces are sorted and cut into groups of equally many; each group counts as its longest
piece, which leaves few sizes, and sequences are composed from these as full as they get, each composition as often
as the groups allow. Real pieces then take the places, and short pieces fill what is left, best fit first.
The plan is a list of runs (so many pieces of this length, from this one on, go to these sequences), which Spark
joins with the pieces.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.bpe import byte_alphabet
from tidemark.llm.shared import stored, with_group_index

#: Groups of equally many pieces among the longer ones.
GROUPS = 768

Run = tuple[int, int]  # length, index of the first piece of that length
Block = tuple[int, tuple[Run, ...]]  # so many sequences, each with the next piece of every run


def _compose(sizes: list[int], left: list[int], capacity: int) -> dict[int, int]:
    """The fullest sequence that holds the largest size still there: uses by position in ``sizes`` (descending)."""
    first = next(i for i, n in enumerate(left) if n)
    room = capacity - sizes[first]
    by = np.full(room + 1, -1)
    reached = np.zeros(room + 1, bool)
    reached[0] = True
    pieces = [i for i, s in enumerate(sizes) for _ in range(min(left[i] - (i == first), room // s))]
    for k, i in enumerate(pieces):
        new = np.zeros_like(reached)
        new[sizes[i] :] = reached[: room + 1 - sizes[i]]
        new &= ~reached
        by[new] = k
        reached |= new
        if reached[room]:
            break
    uses, fill = defaultdict(int, {first: 1}), int(np.flatnonzero(reached)[-1])
    while fill:
        i = pieces[by[fill]]
        uses[i] += 1
        fill -= sizes[i]
    return uses


def plan_packing(counts: dict[int, int], capacity: int, groups: int = GROUPS) -> list[Block]:
    """Sequences for ``counts[length]`` pieces of each length from 1 to ``capacity``."""
    small = capacity // 8
    blocks: list[Block] = []
    stock: list[list[list[int]]] = []  # per group: runs of [length, first, pieces]
    large = [[n, 0, counts[n]] for n in sorted(counts, reverse=True) if n > small and counts[n]]
    per_group = -(-sum(n for _, _, n in large) // groups)
    room = 0
    for length, first, n in large:
        while n:
            if not room:
                stock.append([])
                room = per_group
            take = min(n, room)
            stock[-1].append([length, first, take])
            first, n, room = first + take, n - take, room - take
    sizes = [runs[0][0] for runs in stock]
    left = [sum(n for _, _, n in runs) for runs in stock]

    def take(group: int, n: int) -> list[list[int]]:
        taken, left[group] = [], left[group] - n
        while n:
            length, first, there = stock[group][0]
            k = min(n, there)
            taken.append([length, first, k])
            n -= k
            if k == there:
                stock[group].pop(0)
            else:
                stock[group][0] = [length, first + k, there - k]
        return taken

    while any(left):
        uses = _compose(sizes, left, capacity)
        times = min(left[g] // u for g, u in uses.items())
        members = [take(g, times) for g, u in uses.items() for _ in range(u)]
        while times:
            n = min(m[0][2] for m in members)
            blocks.append((n, tuple((m[0][0], m[0][1]) for m in members)))
            times -= n
            for m in members:
                m[0] = [m[0][0], m[0][1] + n, m[0][2] - n]
                if not m[0][2]:
                    m.pop(0)
    return _fill(blocks, {n: counts[n] for n in sorted(counts, reverse=True) if n <= small}, capacity)


def _fill(blocks: list[Block], small: dict[int, int], capacity: int) -> list[Block]:
    """Put the short pieces, longest first, where they leave the least room."""
    by_room: dict[int, list[Block]] = defaultdict(list)
    for block in blocks:
        by_room[capacity - sum(length for length, _ in block[1])].append(block)
    for length, n in small.items():
        first = 0
        while first < n:
            room = next((r for r in range(length, capacity + 1) if by_room[r]), None)
            if room is None:
                each = min(capacity // length, n - first)
                times = (n - first) // each
                by_room[capacity - each * length].append((times, tuple((length, first + k * times) for k in range(each))))
                first += each * times
                continue
            there, runs = by_room[room].pop()
            k = min(there, n - first)
            by_room[room - length].append((k, (*runs, (length, first))))
            if k < there:
                by_room[room].append((there - k, tuple((size, at + k) for size, at in runs)))
            first += k
    return [block for blocks in by_room.values() for block in blocks]


def pack(pieces: DataFrame, order: list[str], capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    ``order`` names columns that tell the rows apart. Offsets have no gaps. An empty table stays empty.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan, sequence = [], 0
    for n, runs in plan_packing(counts, capacity):
        offset = 0
        for length, first in runs:
            plan.append((length, first, first + n, sequence - first, offset))
            offset += length
        sequence += n
    columns = "length long, _from long, _to long, _shift long, offset long"
    runs = pieces.sparkSession.createDataFrame(plan, columns)
    placed = with_group_index(pieces, "length", order, "_index")
    # The plan has a few thousand rows at most: its size depends on capacity and groups, not on the pieces.
    inside = (F.col("_index") >= F.col("_from")) & (F.col("_index") < F.col("_to"))
    joined = placed.join(F.broadcast(runs.withColumnRenamed("length", "_length")), (F.col("length") == F.col("_length")) & inside)
    return joined.withColumn("sequence_id", F.col("_index") + F.col("_shift")).drop("_index", "_from", "_to", "_shift", "_length")


class TextEncoder:
    """Encodes whole texts like the library does, and faster, by its merge ranks; only texts with special tokens need the library."""

    SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.no_truncation()
        self.library.no_padding()
        # In this kind of vocabulary a token's id is its rank, which is all that the faster encoder needs.
        shown = {c: b for b, c in enumerate(byte_alphabet())}
        ranks = {bytes(map(shown.__getitem__, token)): i for token, i in spec["model"]["vocab"].items()}
        self.fast = tiktoken.Encoding("texts", pat_str=self.SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")

    def ids(self, text: str | None) -> np.ndarray:
        if text and self.special.search(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.fast.encode_to_numpy(text or "", disallowed_special=())


@cache
def encoder(tokenizer_json: str) -> TextEncoder:
    return TextEncoder(tokenizer_json)


def tokenized_pieces(
    docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Cut each text's tokens, closed by ``end_id``, into pieces of ``capacity`` tokens, of which the first may be shorter.

    Returns the id, ``piece`` (from 0), ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit integers).
    A null or empty text is one piece with the end token alone. ``tokenizer_json`` is the content of the file.
    """
    ids = docs.schema[id_col].dataType.simpleString()
    types = [pa.int32(), pa.int64(), pa.int64(), pa.binary()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer_json).ids, np.array([end_id], np.uint32)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                owners, rows = [], []
                for i, text in enumerate(part.column(1)):
                    tokens = np.append(encode(text.as_py()), end)
                    borders = [0, *range(len(tokens) % capacity or capacity, len(tokens) + 1, capacity)]
                    owners += [i] * (len(borders) - 1)
                    rows += [(n, a, b - a, tokens[a:b].tobytes()) for n, (a, b) in enumerate(zip(borders, borders[1:]))]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(owners)), *columns], [id_col, "piece", "start", "length", "ids"])

    return docs.select(id_col, text_col).mapInArrow(cut, f"{id_col} {ids}, piece int, start long, length long, ids binary")


def pack_documents(
    docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Place every piece of every text: its id, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``.

    The checksum of its ids stands for the ids themselves, which :func:`tokenized_pieces` gives.
    """
    pieces = tokenized_pieces(docs, tokenizer_json, end_id, capacity, id_col, text_col)
    pieces = stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return pack(pieces, [id_col, "piece"], capacity)
