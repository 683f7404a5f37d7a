"""Removes lines that also stand in another document, while documents come and go.

An index remembers which lines the documents hold. It is cut into shards by a hash of the line. A shard has a cuckoo
filter, two bytes for each line, that tells at once that most lines of a new batch are new; only the others are looked
up in the exact table behind it, which holds the number of documents with each line and the smallest id among them.
Deleting documents lowers these counts and takes lines that nobody holds any more out of the filters, so that what a
document lost because of another comes back once that other one has gone.

Every change adds a version with its own files, named in a small commit file that is written last. Files of an
interrupted change are never read.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.cuckoo import CuckooFilter
from tidemark.llm.shared import stored
from tidemark.sources import hadoop

#: Shorter lines, in characters without white space at both ends, are never removed.
SHORTEST = 10
#: Lines for each shard of a new index.
SHARD_LINES = 5_000
#: Lines held by more than this share of all (document, line) pairs are sent to every task; there can't be more than its inverse.
FREQUENT = 1e-4
LINE = ["a", "b"]  # both halves of a line's 128-bit hash


def line_key(line: bytes) -> bytes | None:
    """A hash of the line without white space around it and with A-Z in lower case; None if it is too short."""
    key = line.strip().lower()
    if len(key) < SHORTEST or len(key) < 4 * SHORTEST and len(key.decode()) < SHORTEST:
        return None
    return xxhash.xxh3_128_digest(key)


def _line_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, keys = [], []
        for i, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            found = {line_key(line) for line in (text.as_py() or "").encode().split(b"\n")} - {None}
            ids += [i] * len(found)
            keys += found
        a, b = np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2).T
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(a), pa.array(b)], ["id", *LINE])


def document_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, a, b``: the distinct lines of each row."""
    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(_line_keys, "id long, a long, b long")


class LineIndex:
    """The lines of a changing set of documents, under ``root`` (a path that all executors reach).

    Ids are longs. A null id is one like any other, and greater than all.
    """

    COUNTS = "a long, b long, documents long, first long, version int"
    HELD = "id long, a long, b long, change int, version int"
    FILTERS = "shard int, buckets int, tags binary"

    def __init__(self, spark: SparkSession, root: str, id_col: str = "doc_id", text_col: str = "text"):
        self.spark, self.root, self.id_col, self.text_col = spark, root.rstrip("/"), id_col, text_col
        commits = sorted(e.path for e in hadoop.glob_files(spark, f"{self.root}/commits/*"))
        self.versions: list[str] = [c.rpartition("/")[2] for c in commits]
        self.shards = json.loads(hadoop.read_bytes(spark, commits[0]))["shards"] if commits else 0

    def _read(self, kind: str, schema: str, versions: list[str]) -> DataFrame:
        if not versions:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.root}/{kind}/{v}" for v in versions))

    def counts(self) -> DataFrame:
        """``a, b, documents, first``: how many documents hold each line, and the smallest id of them."""
        latest = F.max_by(F.struct("documents", "first"), "version").alias("now")
        return self._read("counts", self.COUNTS, self.versions).groupBy(LINE).agg(latest).select(*LINE, "now.*")

    def _shard(self) -> Column:
        return F.pmod("a", F.lit(self.shards)).cast("int").alias("shard")

    def _filters(self) -> DataFrame:
        return self._read("filters", self.FILTERS, self.versions[-1:])

    def insert(self, docs: DataFrame) -> None:
        """Add documents, none of which may be in the index yet."""
        self._change(docs, 1)

    def delete(self, docs: DataFrame) -> None:
        """Take documents out again; they come with the texts that they had when they were added."""
        self._change(docs, -1)

    def _change(self, docs: DataFrame, change: int) -> None:
        number = len(self.versions)
        name = f"{number:06d}-{uuid.uuid4().hex[:12]}"
        held = document_lines(docs, self.id_col, self.text_col).distinct()
        held.withColumns({"change": F.lit(change), "version": F.lit(number)}).write.parquet(f"{self.root}/held/{name}")
        batch = self._read("held", self.HELD, [name]).groupBy(LINE).agg(F.count("*").alias("n"), F.min("id").alias("first"))
        if not self.shards:
            self.shards = -(-batch.count() // SHARD_LINES) or 1

        # Lines that the filters don't know need no look into the exact table.
        known = self._known(batch) if number else self.spark.createDataFrame([], "a long, b long")
        before = self.counts().join(known, LINE, "left_semi").withColumnsRenamed({"documents": "_n", "first": "_first"})
        now = batch.join(before, LINE, "left").withColumn("documents", F.coalesce("_n", F.lit(0)) + change * F.col("n"))
        if change > 0:
            now = now.withColumn("first", F.least("first", "_first"))
        else:
            now = now.drop("first").join(self._first_left(batch, name), LINE, "left")
        now.select(*LINE, "documents", "first", F.lit(number).alias("version"), F.coalesce("_n", F.lit(0)).alias("before")).write.parquet(
            f"{self.root}/counts/{name}"
        )

        moved = self._read("counts", f"{self.COUNTS}, before long", [name]).filter("(documents = 0) != (before = 0)")
        self._update_filters(moved.select(self._shard(), "b", F.col("documents") > 0)).write.parquet(f"{self.root}/filters/{name}")
        hadoop.write_bytes(self.spark, f"{self.root}/commits/{name}", json.dumps({"shards": self.shards}).encode())
        self.versions.append(name)

    def _first_left(self, lines: DataFrame, name: str) -> DataFrame:
        """The smallest id that still holds each of ``lines``."""
        held = self._read("held", self.HELD, [*self.versions, name]).join(lines.select(LINE), LINE, "left_semi")
        return held.groupBy(*LINE, "id").agg(F.sum("change").alias("n")).filter("n > 0").groupBy(LINE).agg(F.min("id").alias("first"))

    def _known(self, lines: DataFrame) -> DataFrame:
        """Those of ``lines`` that the filters take for known."""

        def ask(lines: pa.Table, filters: pa.Table) -> pa.Table:
            lines = lines.select(LINE)
            if not len(filters):
                return lines.slice(0, 0)
            shard = CuckooFilter.from_bytes(filters["buckets"][0].as_py(), filters["tags"][0].as_py())
            return lines.filter(pa.array(shard.contains(lines["b"].to_numpy().view(np.uint64))))

        return lines.select(self._shard(), *LINE).groupBy("shard").cogroup(self._filters().groupBy("shard")).applyInArrow(ask, "a long, b long")

    def _update_filters(self, moved: DataFrame) -> DataFrame:
        """All filters, after lines (``shard``, ``b``, whether there is one now) came and went."""

        def update(moved: pa.Table, filters: pa.Table) -> pa.Table:
            entries, there = moved.column(1).to_numpy().view(np.uint64), moved.column(2).to_numpy()
            if len(filters):
                shard = CuckooFilter.from_bytes(filters["buckets"][0].as_py(), filters["tags"][0].as_py())
            else:
                shard = CuckooFilter.for_entries(len(entries))
            shard.delete(entries[~there])
            shard.insert(entries[there])
            number = (moved if len(moved) else filters)["shard"][0].as_py()
            return pa.table([pa.array([number], pa.int32()), pa.array([len(shard.tags)], pa.int32()), pa.array([shard.to_bytes()])],
                            ["shard", "buckets", "tags"])

        return moved.groupBy("shard").cogroup(self._filters().groupBy("shard")).applyInArrow(update, self.FILTERS)

    def clean(self, docs: DataFrame, name: str = "lines") -> DataFrame:
        """Add the struct ``name`` to documents of the index: ``kept`` (text), ``n_lines`` and ``n_dropped``.

        A line stays in the document of smallest id that holds it, as often as it stands there; the others lose it.
        Lines under ten characters stay everywhere. A null or empty text is one empty line.
        """
        shared = stored(self.counts().filter("documents > 1"), "shared-lines")
        total = shared.agg(F.sum("documents")).first()[0] or 0
        frequent = F.col("documents") > FREQUENT * total
        held = stored(document_lines(docs, self.id_col, self.text_col), "held-lines")
        # A line that much of the corpus holds would fill one task; such lines are few enough to go to all tasks.
        common = held.join(F.broadcast(shared.filter(frequent)), LINE)
        found = common.unionByName(held.join(shared.filter(~frequent), LINE))
        drop = found.filter("id > first or id is null").groupBy("id").agg(F.collect_set(F.struct(*LINE)).alias("_drop"))
        joined = docs.join(drop.withColumnRenamed("id", "_id"), F.col(self.id_col).eqNullSafe(F.col("_id")), "left")
        return joined.withColumn(name, _without(F.col(self.text_col), F.col("_drop"))).drop("_id", "_drop")


KEPT = T.StructType([T.StructField("kept", T.StringType()), T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])


@F.arrow_udf(KEPT)
def _without(texts: pa.Array, drop: pa.Array) -> pa.Array:
    rows = []
    for text, keys in zip(texts, drop):
        lines = kept = (text.as_py() or "").encode().split(b"\n")
        if keys.is_valid:
            gone = {np.array([k["a"], k["b"]]).tobytes() for k in keys.as_py()}
            kept = [line for line in lines if line_key(line) not in gone]
        rows.append((b"\n".join(kept).decode(), len(lines), len(lines) - len(kept)))
    columns = zip(*rows) if rows else [[]] * 3
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.string(), pa.int64(), pa.int64()])], KEPT.names)
