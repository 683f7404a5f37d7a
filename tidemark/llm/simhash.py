"""Near-duplicate documents by SimHash fingerprints, found with pigeonring filtering.

A fingerprint is cut into segments laid out as a ring. If two fingerprints differ in at most ``t`` of 64 bits,
then from some segment on, every run of ``l`` consecutive segments differs in at most ``l * t / segments`` bits.
The first few segments of such a run can't differ at all, which gives the key of an equi-join; the longer runs
then prune its candidates before the whole fingerprints are compared.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.components import connected_components
from tidemark.llm.shared import stored

#: Fingerprints link at this many differing bits or fewer.
MAX_BITS = 2
#: Segments of the ring. More segments give more, but longer and rarer, join keys.
SEGMENTS = 5
#: Buckets with more fingerprints than this are linked through shared neighbours instead of pair by pair.
CROWDED = 64


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Unsigned 64-bit SimHash over word shingles, A-Z lower-cased.

    A text of fewer words is one shingle; one without words (or null) gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        part = [b" ".join(words[i : i + shingle]) for i in range(at, min(n, at + (1 << 16)))]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in part), ">u8", len(part))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


@F.arrow_udf(T.LongType())
def simhash(texts: pa.Array) -> pa.Array:
    """Fingerprints as signed longs (the same 64 bits)."""
    prints = np.fromiter((fingerprint(t.as_py()) for t in texts), np.uint64, len(texts))
    return pa.array(prints.view(np.int64))


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _ring_masks(segments: int) -> list[list[int]]:
    """``[start][l - 1]``: the bits of ``l`` consecutive segments from ``start`` on, around the ring."""
    cuts = [round(64 * i / segments) for i in range(segments + 1)]
    single = [(1 << cuts[i + 1]) - (1 << cuts[i]) for i in range(segments)]
    return [[sum(single[(s + j) % segments] for j in range(n)) for n in range(1, segments + 1)] for s in range(segments)]


def fingerprint_links(prints: DataFrame, segments: int = SEGMENTS, crowded: int = CROWDED) -> DataFrame:
    """Links between distinct fingerprints (column ``fp``) that differ in at most :data:`MAX_BITS` bits.

    Returns columns ``a`` and ``b``. Following the links reaches exactly what following all close pairs would
    reach. In a bucket of more than ``crowded`` fingerprints not every close pair is listed: two fingerprints
    that differ in two bits or fewer both lie within one bit of a common value, so each joins the group of every
    such value, and a group (of at most 65 members) is linked to its smallest member.
    """
    masks = _ring_masks(segments)
    same = next(n for n in range(segments, 0, -1) if n * MAX_BITS < segments)
    keys = F.array(*(F.struct(F.lit(s).alias("s"), F.col("fp").bitwiseAND(F.lit(_signed(masks[s][same - 1]))).alias("key"))
                     for s in range(segments)))
    rows = prints.select("fp", F.inline(keys))
    shared = rows.groupBy("s", "key").agg(F.count("*").alias("n")).filter("n > 1")
    rows = stored(rows.join(shared, ["s", "key"]), "buckets")

    a, b = (rows.filter(F.col("n") <= crowded).select("s", "key", F.col("fp").alias(x)) for x in "ab")
    differ = F.col("a").bitwiseXOR(F.col("b"))

    def within(n: int) -> Column:
        mask = F.element_at(F.array(*(F.lit(_signed(m[n - 1])) for m in masks)), F.col("s") + 1)
        return F.bit_count(differ.bitwiseAND(mask)) <= n * MAX_BITS // segments

    chain = reduce(Column.__and__, (within(n) for n in range(same + 1, segments + 1)))
    pairs = a.join(b, ["s", "key"]).filter((F.col("a") < F.col("b")) & chain).select("a", "b")

    flips = F.array(F.lit(0).cast("long"), *(F.lit(_signed(1 << i)) for i in range(64)))
    free = F.element_at(F.array(*(F.lit(_signed(m[same - 1])) for m in masks)), F.col("s") + 1)
    around = (
        rows.filter(F.col("n") > crowded)
        .select("s", "fp", F.explode(F.filter(flips, lambda x: x.bitwiseAND(free) == 0)).alias("flip"))
        .select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("middle"))
        .groupBy("middle")
        .agg(F.collect_set("fp").alias("near"))
        .filter(F.size("near") > 1)
    )
    stars = around.select(F.array_min("near").alias("a"), F.explode("near").alias("b")).filter("a <> b")
    return pairs.union(stars)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest id reachable over fingerprints that differ in at most :data:`MAX_BITS` bits,
    the document itself included. Documents without words share fingerprint 0 and link like any other. Ids are
    longs; an empty table gives an empty result.
    """
    prints = stored(docs.select(F.col(id_col), simhash(F.col(text_col)).alias("fingerprint")), "fingerprints")
    first = stored(prints.groupBy(F.col("fingerprint").alias("fp")).agg(F.min(id_col).alias("first")), "distinct-fingerprints")
    links = (
        fingerprint_links(first.select("fp"))
        .join(first.select(F.col("fp").alias("a"), F.col("first").alias("first_a")), "a")
        .join(first.select(F.col("fp").alias("b"), F.col("first").alias("first_b")), "b")
    )
    roots = connected_components(links.select(F.col("first_a").alias("a"), F.col("first_b").alias("b")))
    labelled = first.join(roots, F.col("first") == F.col("node"), "left").select(
        F.col("fp").alias("fingerprint"), F.coalesce("root", "first").alias("component_id")
    )
    return prints.join(labelled, "fingerprint").select(id_col, "fingerprint", "component_id")


def keep_first(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with the smallest id of their group of near-duplicates, with all their columns."""
    found = near_duplicates(docs, id_col, text_col)
    dropped = stored(found.filter(F.col(id_col) != F.col("component_id")).select(id_col), "near-copies")
    return docs.join(dropped, id_col, "left_anti")
