"""Exact removal of repeated passages: bytes covered by a 100-byte string that also starts earlier in the corpus.

Sorting every suffix of a corpus would move each text many times over, so the suffixes are sorted in buckets, and
only where it can matter. All 100-byte strings that contain the same *anchor* (of all 32-byte strings inside, the one
with the lowest hash) form a bucket; equal strings always share a bucket. Consecutive strings with one anchor travel as
one run. Equal runs are found by their hashes alone. What is left are anchors in different surroundings, such as the
two ends of a repeated passage: their suffixes are sorted bucket by bucket. Strings that tie on their first and last 16
bytes are told apart by names given beforehand to the 88-byte strings at a difference cover of the positions: any two
positions reach such a pair of names within 13 bytes, so memory holds names for 4 in 13 positions instead of whole strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.shared import stored

LENGTH = 100
ANCHOR = 32
EDGE = 16
#: Every difference modulo 13 is one between two members of the cover.
MODULUS, COVER = 13, (0, 1, 3, 9)
#: ``SHIFT[a, b]``: how far positions of residues a and b must move to both lie in the cover.
SHIFT = np.array([
    [next(d for d in range(MODULUS) if (a + d) % MODULUS in COVER and (b + d) % MODULUS in COVER) for b in range(MODULUS)]
    for a in range(MODULUS)
])
#: Bytes of text handled at a time.
BLOCK = 1_000_000


def _words(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position on, as one number."""
    words = data.astype(np.uint64)
    for n in (1, 2, 4):
        words = words[:-n] | (words[n:] << np.uint64(8 * n))
    return words


def _names(words: np.ndarray, at: np.ndarray | slice, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes (a multiple of 8) from each position on."""
    name = np.zeros(1, np.uint64)
    for i in range(0, length, 8):
        part = words[at + i] if isinstance(at, np.ndarray) else words[i : at.stop + i]
        name = (name ^ part) * np.uint64(0x9E3779B97F4A7C15)
        name ^= name >> np.uint64(29)
    return name * np.uint64(0xBF58476D1CE4E5B9)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    n = 1
    while 2 * n <= width:
        values, n = np.minimum(values[:-n], values[n:]), 2 * n
    return np.minimum(values[: len(values) - (width - n)], values[width - n :]) if width > n else values


def find_runs(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor: anchor name, hash of the run's bytes, text number, start, number of strings."""
    joined = b"".join(texts)
    ends = np.cumsum([len(t) for t in texts])
    if len(joined) < LENGTH:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    words = _words(np.frombuffer(joined, np.uint8))
    names = _names(words, slice(0, len(joined) - ANCHOR + 1), ANCHOR)
    # High bits choose the anchor, low bits hold its place: of equal ones the leftmost is taken.
    places = (names & ~np.uint64(0xFFFFFFFF)) | np.arange(len(names), dtype=np.uint64)
    anchor = _lowest(places, LENGTH - ANCHOR + 1)
    owner = np.searchsorted(ends, np.arange(len(anchor)), "right")
    start = np.flatnonzero(np.arange(len(anchor)) + LENGTH <= ends[owner])
    new = np.flatnonzero(np.append(True, (np.diff(anchor[start]) != 0) | (np.diff(start) != 1))[: len(start)])
    first, count = start[new], np.diff(np.append(new, len(start)))
    run = zip(first.tolist(), (first + count + LENGTH - 1).tolist())
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(joined[a:b]) for a, b in run), np.uint64, len(first))
    at = (anchor[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = owner[first]
    return names[at], hashes, text, first - (ends[text] - np.array([len(t) for t in texts])[text]), count


def seen_before(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each 100-byte string of ``data`` from ``starts`` on: does an equal one stand earlier in ``starts``?"""
    words = _words(np.append(data, np.zeros(LENGTH, np.uint8)))
    covered = np.flatnonzero(np.isin(np.arange(len(data)) % MODULUS, COVER))
    covered = covered[covered <= len(data) - (LENGTH - MODULUS + 1)]
    names = np.zeros(len(data) + MODULUS, np.uint64)
    names[covered] = _names(words, covered, LENGTH - MODULUS + 1)
    keys = np.stack([words[starts + i] for i in (0, 8, LENGTH - EDGE, LENGTH - EDGE + 8)])
    rest, seen = np.lexsort(keys), np.zeros(len(starts), bool)
    while len(rest):
        tied = (keys[:, rest[1:]] == keys[:, rest[:-1]]).all(axis=0)
        group = np.flatnonzero(np.append(True, ~tied))
        leader = np.repeat(rest[group], np.diff(np.append(group, len(rest))))
        a, b = starts[rest], starts[leader]
        shift = SHIFT[a % MODULUS, b % MODULUS]
        same = names[a + shift] == names[b + shift]
        seen[rest[same & (rest != leader)]] = True
        rest = rest[~same]
    return seen


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of each document. Of equal runs in a block only the first stays open; the others are settled here."""
    for batch in batches:
        batch = batch.take(pc.sort_indices(batch, sort_keys=[(batch.schema.names[0], "ascending")]))
        ids = batch.column(0).to_numpy()
        batch = batch.filter(pa.array(np.append(True, ids[1:] != ids[:-1])[: len(ids)]))  # a repeated row is one document
        size = pc.cumulative_sum(pc.fill_null(pc.binary_length(batch.column(1)), 0)).to_numpy()
        cuts = np.flatnonzero(np.diff(size // BLOCK, prepend=0, append=-1)) if len(size) else []
        for at, end in zip([0, *cuts], cuts):
            part = batch.slice(at, end - at)
            name, hashes, text, start, count = find_runs([(t.as_py() or "").encode() for t in part.column(1)])
            open_ = np.zeros(len(name), bool)
            open_[np.unique(hashes, return_index=True)[1]] = True
            # Neighbouring settled runs of a document become one, under a name of their own.
            follows = np.append(False, ~open_[1:] & ~open_[:-1] & (text[1:] == text[:-1]))[: len(name)]
            keep = np.flatnonzero(~follows)
            count = np.add.reduceat(count, keep) if len(keep) else count
            name = np.where(open_, name, hashes + start.astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(name[keep].view(np.int64)), pa.array(hashes[keep].view(np.int64)), part.column(0).take(pa.array(text[keep])),
                 pa.array(start[keep], pa.int64()), pa.array(np.where(open_[keep], count, -count), pa.int64())],
                ["name", "hash", "id", "start", "count"],
            )


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the runs listed with each text."""
    for batch in batches:
        for at in range(0, len(batch), 200):
            rows = [
                (r["name"], i, r["start"], r["count"], data[r["start"] : r["start"] + r["count"] + LENGTH - 1])
                for i, text, runs in zip(*(c.to_pylist() for c in batch.slice(at, 200).columns))
                for data in [text.encode()]
                for r in runs
            ]
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["name", "id", "start", "count", "data"])


def _sorted_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort whole buckets together, about a block at a time, and give the strings that stand earlier as spans."""

    def settle(rows: pa.Table) -> pa.RecordBatch:
        keys = np.stack([rows[c].to_numpy() for c in ("name", "id", "start")])
        rows = rows.filter(pa.array(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))))  # repeated rows again
        data = rows["data"].combine_chunks()
        size = pc.binary_length(data).to_numpy()
        count, start, ids = (rows[c].to_numpy() for c in ("count", "start", "id"))
        owner = np.repeat(np.arange(len(size)), count)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        seen = seen_before(np.frombuffer(b"".join(data.to_pylist()), np.uint8), (np.cumsum(size) - size)[owner] + nth)
        owner, place = owner[seen], start[owner[seen]] + nth[seen]
        new = np.flatnonzero(np.append(True, (np.diff(owner) != 0) | (np.diff(place) != 1))[: len(owner)])
        last = np.append(new[1:], len(owner))[: len(new)] - 1
        return pa.RecordBatch.from_arrays([pa.array(ids[owner[new]]), pa.array(place[new]), pa.array(place[last] + LENGTH)], ["id", "from", "to"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        name = batch.column(0).to_numpy()
        last = int(np.searchsorted(name, name[-1]))
        if held and sum(b.nbytes for b in held) > BLOCK and (last or held[-1].column(0)[-1].as_py() != name[0]):
            yield settle(pa.Table.from_batches([*held, batch.slice(0, last)]))
            held, batch = [], batch.slice(last)
        held.append(batch)
    if held:
        yield settle(pa.Table.from_batches(held))


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of UTF-8 bytes that a repeat covers: ``id``, ``from``, ``to`` (exclusive). Spans may overlap.

    Of equal strings the one in the smallest id, and there the leftmost, is the original. Ids are longs; rows of one id
    hold one text and count as one document. Texts
    under 100 bytes, empty or null have no span.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("octet_length(text) >= 100")
    runs = texts.mapInArrow(_runs, "name long, hash long, id long, start long, count long")
    # One shuffle, by anchor, serves both windows.
    equal = Window.partitionBy("name", "hash")
    bucket = Window.partitionBy("name")
    found = runs.repartition("name").select(
        "*", (F.struct("id", "start") != F.min(F.struct("id", "start")).over(equal)).alias("again"), (F.min("hash").over(bucket) != F.max("hash").over(bucket)).alias("mixed")
    )
    found = stored(found.filter("count < 0 or again or mixed"), "repeated-runs")
    settled = found.filter("count < 0 or again")
    whole = settled.select("id", F.col("start").alias("from"), (F.col("start") + F.abs("count") + LENGTH - 1).alias("to"))

    unsettled = found.filter("count > 0 and not again").groupBy("id").agg(F.collect_set(F.struct("name", "start", "count")).alias("runs"))
    data = texts.join(unsettled, "id").mapInArrow(_surroundings, "name long, id long, start long, count long, data binary")
    ends = data.repartition("name").sortWithinPartitions("name", "id", "start").mapInArrow(_sorted_buckets, "id long, from long, to long")
    return whole.union(ends)


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if merged and a <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(b, merged[-1][1])
        else:
            merged.append((a, b))
    return merged


CUT = T.StructType([T.StructField("kept", T.BinaryType()), T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType())])


@F.arrow_udf(CUT)
def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, found in zip(texts, spans):
        data = (text.as_py() or "").encode()
        merged = merge_spans([(s["from"], s["to"]) for s in found.as_py() or []])
        borders = [0, *(x for span in merged for x in span), len(data)]
        kept = b"".join(data[a:b] for a, b in zip(borders[::2], borders[1::2]))
        rows.append((kept, len(data) - len(kept), len(merged)))
    columns = zip(*rows) if rows else [[]] * 3
    return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _CUT_ARROW)], CUT.names)


_CUT_ARROW = [pa.field("kept", pa.binary()), pa.field("n_removed", pa.int64()), pa.field("n_spans", pa.int64())]


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", name: str = "cut") -> DataFrame:
    """Add the struct ``name`` to every document: ``kept`` (bytes), ``n_removed`` and ``n_spans``.

    A null text counts as empty. Kept bytes may end inside a character; :func:`readable` gives them as text.
    """
    spans = repeated_spans(docs, id_col, text_col).groupBy("id").agg(F.collect_set(F.struct("from", "to")).alias("_spans"))
    joined = docs.join(spans.withColumnRenamed("id", "_id"), F.col(id_col) == F.col("_id"), "left")
    return joined.withColumn(name, _cut(F.col(text_col), F.col("_spans"))).drop("_id", "_spans")


@F.arrow_udf(T.StringType())
def _readable(data: pa.Array) -> pa.Array:
    return pa.array([d.as_py().decode(errors="ignore") for d in data], pa.string())


def readable(kept: Column) -> Column:
    """Kept bytes as text, without the stray bytes of characters that a cut went through."""
    return _readable(kept)
