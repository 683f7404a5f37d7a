"""Publishing deltas: gzip text plus the table's header and a counted completion marker.

Destinations
    primary  ``<out_root>/<YYYYMMDD>T/<schema>/<table>/`` (the curr date, then ``T``)
    second   ``<dup_root>/<schema>/<table>/<YYYYMMDD>/`` (date last, no suffix)

Order per destination: the data (Spark text writer, gzip, overwrite so a rerun replaces
and never appends), then ``_HEADER_000`` (curr's header, byte for byte), then ``_SUCCESS``
holding the number of distinct delta lines and a newline. The Hadoop committer's own
empty ``_SUCCESS`` is switched off, so a marker only ever appears once data and header are
complete, and a failed table never gets one.

The deltas of many tables are computed by one Spark job and stored once as a counted
table (``pair_id``, line, copies) in the run folder, ordered by ``pair_id``: its number of files
follows its size, not the number of deltas, and a write of one delta reads only that delta's row
groups. New destinations are written together; writes that replace one run concurrently from a
small thread pool, so many small tables do not queue behind each other.
"""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import day_label
from tidemark.functions.packing import pack
from tidemark.operators.bag import expand_copies
from tidemark.sources import hadoop
from tidemark.sources.backups import HEADER_FILE, SUCCESS_FILE

#: Concurrent destination writes (each one a distributed Spark job).
PUBLISH_THREADS = 8

#: Schema of the stored counted deltas.
STORED_COUNTS_SCHEMA = "line string, copies bigint, pair_id bigint"

LOG = logging.getLogger(__name__)

#: Uncompressed text bytes aimed at per output file; a delta smaller than this is one file.
TARGET_FILE_BYTES = 128 << 20

#: New destinations written by one task: creating a file takes longer than writing a small delta.
FOLDERS_PER_TASK = 16


class MissingHeaderError(RuntimeError):
    """The later backup has no ``_HEADER_000``; nothing is written."""


class UnwritableLineError(ValueError):
    """A delta line cannot be written as one line of text."""


UNWRITABLE = "delta line holds a null or a line break; publish it as Parquet"


def side_by_side(work: Callable, items: Iterable) -> list:
    """``work`` of every item, in order, a few at a time: for small files and Spark writes of single destinations."""
    with ThreadPoolExecutor(max_workers=PUBLISH_THREADS) as pool:
        return list(pool.map(work, items))


def unwritable() -> Column:
    return F.col("line").isNull() | F.col("line").contains("\n") | F.col("line").contains("\r")


def primary_location(out_root: str, schema: str, table: str, curr: _dt.date) -> str:
    return f"{out_root.rstrip('/')}/{day_label(curr)}T/{schema}/{table}"


def dup_location(dup_root: str, schema: str, table: str, curr: _dt.date) -> str:
    return f"{dup_root.rstrip('/')}/{schema}/{table}/{day_label(curr)}"


def output_files(text_bytes: int) -> int:
    """Number of files for a delta of ``text_bytes`` uncompressed bytes."""
    return max(1, -(-int(text_bytes) // TARGET_FILE_BYTES))


def text_lines(
    counts: DataFrame, files: int | None = None, keep: tuple[str, ...] = (), deal: list[Column] | None = None
) -> DataFrame:
    """One ``value`` row per delta line copy, refusing lines that text cannot carry.

    A null or a line break inside a record would change the data when read back, so such a
    line fails the job (on the executor, before anything is committed). ``files`` sets how
    many tasks (and so files) produce the copies; by default the session's parallelism.
    ``keep`` names extra columns carried along (for a partitioned write), ``deal`` the columns
    that decide on the task.
    """
    checked = F.when(unwritable(), F.raise_error(F.lit(UNWRITABLE)))
    return expand_copies(counts.select("line", "copies", *keep), spread=True if files is None else files, deal=deal).select(
        F.coalesce(checked.cast("string"), F.col("line")).alias("value"), *keep
    )


def write_text(lines: DataFrame, path: str) -> None:
    (
        lines.write.mode("overwrite")
        .option("compression", "gzip")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        .text(path)
    )


def write_packed_index(index: DataFrame, path: str) -> None:
    """Write index rows (``line``, ``fingerprint``, ``copies``) in the caret-packed text form,
    one ``<line>^<fingerprint>`` per copy, gzip; the fingerprint is the text after the last
    caret, so lines holding carets read back unchanged."""
    packed = index.select(pack("line", "fingerprint").alias("line"), "copies")
    write_text(text_lines(packed), path)


def write_header(spark: SparkSession, path: str, header: bytes) -> None:
    hadoop.write_bytes(spark, f"{path}/{HEADER_FILE}", header)


def write_marker(spark: SparkSession, path: str, distinct_new: int) -> None:
    hadoop.write_bytes(spark, f"{path}/{SUCCESS_FILE}", f"{int(distinct_new)}\n".encode("ascii"))


def read_marker(spark: SparkSession, path: str) -> str | None:
    raw = hadoop.read_bytes(spark, f"{path}/{SUCCESS_FILE}")
    return None if raw is None else raw.decode("ascii", errors="replace")


def read_header(spark: SparkSession, path: str) -> bytes | None:
    return hadoop.read_bytes(spark, f"{path}/{HEADER_FILE}")


@dataclass
class Publication:
    """One delta to publish: where, with which header, and its two counts."""

    pair_id: int
    schema_name: str
    table_name: str
    prev_date: _dt.date
    curr_date: _dt.date
    header: bytes | None
    destinations: list[tuple[str, str]] = field(default_factory=list)  # (label, path)
    rows_written: int = 0
    distinct_new: int = 0
    text_bytes: int = 0
    error: str | None = None


def store_counts(pair_counts: DataFrame, path: str) -> DataFrame:
    """Write ``pair_id, line, copies`` in the order of pairs, and read it back (cuts lineage)."""
    (
        pair_counts.select("pair_id", "line", "copies")
        .hint("rebalance", "pair_id")
        .sortWithinPartitions("pair_id")
        .write.mode("overwrite")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        .parquet(path)
    )
    return pair_counts.sparkSession.read.schema(STORED_COUNTS_SCHEMA).parquet(path)


def size_stats(stored: DataFrame) -> dict[int, tuple[int, int, int]]:
    """``pair_id -> (rows_written, distinct_new, text_bytes)``, one small row per delta."""
    rows = stored.groupBy("pair_id").agg(
        F.sum("copies").alias("n"),
        F.count(F.lit(1)).alias("d"),
        F.sum((F.octet_length("line") + 1) * F.col("copies")).alias("b"),
    ).collect()
    return {int(r["pair_id"]): (int(r["n"]), int(r["d"]), int(r["b"])) for r in rows}


def publish_one(spark: SparkSession, stored: DataFrame, pub: Publication, labels: set[str] | None = None) -> None:
    """Write one delta to its destinations (all, or ``labels``): all data, then headers, then markers.

    Lines that text cannot carry are refused before anything is overwritten, and no
    destination gets a marker unless every one of them is complete.
    """
    part = stored.filter(F.col("pair_id") == pub.pair_id)
    if not part.filter(unwritable()).isEmpty():
        raise UnwritableLineError(UNWRITABLE)
    paths = [path for label, path in pub.destinations if labels is None or label in labels]
    for path in paths:
        write_text(text_lines(part, output_files(pub.text_bytes)), path)
    if pub.header is not None:
        for path in paths:
            write_header(spark, path, pub.header)
    for path in paths:
        write_marker(spark, path, pub.distinct_new)


def publish_new(spark: SparkSession, stored: DataFrame, folders: dict[str, Publication], stage: str) -> None:
    """Publish deltas to ``folders`` that do not exist yet with a single Spark job.

    Every folder's lines are written, partitioned by folder, into ``stage`` (a folder of this
    run). A large delta is dealt into as many files as its size asks for, a small one is one
    file, and the number of tasks grows with the folders as well as with the text. Each staged
    folder is then renamed to its destination, followed by the header and the marker.
    """
    dests = list(folders.items())
    mapping = spark.createDataFrame(
        [(pub.pair_id, i, output_files(pub.text_bytes)) for i, (_, pub) in enumerate(dests)], "pair_id bigint, dest_id bigint, files int"
    )
    tasks = max(
        spark.sparkContext.defaultParallelism, len(dests) // FOLDERS_PER_TASK, output_files(sum(pub.text_bytes for _, pub in dests))
    )
    file = F.pmod(F.xxhash64("line", "_chunk"), F.col("files"))
    # One small row for each folder: sent to all tasks, so that a large delta isn't gathered in one of them.
    rows = text_lines(stored.join(F.broadcast(mapping), "pair_id"), tasks, ("dest_id", "files"), [F.col("dest_id"), file])
    (
        rows.drop("files")
        .write.mode("errorifexists")
        .option("compression", "gzip")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        .partitionBy("dest_id")
        .text(stage)
    )

    def place(i: int) -> None:
        path, pub = dests[i]
        staged = f"{stage}/dest_id={i}"
        if pub.rows_written:
            hadoop.move_into_place(spark, staged, path)
        else:
            hadoop.mkdirs(spark, path)  # an empty delta is still published
        if pub.header is not None:
            write_header(spark, path, pub.header)

    side_by_side(place, range(len(dests)))
    # Markers come last, when the data and headers of all are in place.
    side_by_side(lambda dest: write_marker(spark, dest[0], dest[1].distinct_new), dests)


def publish_all(
    spark: SparkSession,
    stored: DataFrame,
    pubs: list[Publication],
    labels: dict[int, set[str]] | None = None,
    stage: str | None = None,
) -> None:
    """Publish every delta (only the destinations in ``labels[pair_id]`` when given); a
    failure is recorded on its publication and stops no other.

    Publications that share a primary folder count in ``pair_id`` order: a folder that several
    of them name ends with the last one's delta. With ``stage`` (a fresh folder of this run),
    those whose folders are all new are published together by :func:`publish_new`; if that job
    fails they fall back to the one-by-one path below, which isolates the failing table.
    Existing destinations are replaced one Spark write each, different primary folders in
    parallel.
    """
    groups: dict[str, list[Publication]] = {}
    for pub in sorted(pubs, key=lambda x: x.pair_id):
        groups.setdefault(pub.destinations[0][1] if pub.destinations else str(pub.pair_id), []).append(pub)

    def wanted(pub: Publication) -> list[str]:
        return [path for label, path in pub.destinations if labels is None or label in labels.get(pub.pair_id, set())]

    if stage is not None:
        refused = {r["pair_id"] for r in stored.filter(unwritable()).select("pair_id").distinct().collect()}

        def is_new(group: list[Publication]) -> bool:
            paths = {path for pub in group for path in wanted(pub)}
            return bool(paths) and not any(hadoop.exists(spark, path) for path in paths)

        new = [k for k, yes in zip(groups, side_by_side(is_new, groups.values()), strict=True) if yes]
        folders = {}
        for pub in (pub for k in new for pub in groups[k]):
            if pub.pair_id in refused:
                pub.error = f"publish failed: {UNWRITABLE}"
            else:
                folders |= dict.fromkeys(wanted(pub), pub)
        try:
            if folders:
                publish_new(spark, stored, folders, stage)
            groups = {k: group for k, group in groups.items() if k not in set(new)}
        except Exception as exc:
            # One write per destination isolates the failing table, whose own error is then reported.
            LOG.warning("publishing together failed, going on one by one: %s", exc)

    def run(group: list[Publication]) -> None:
        for pub in group:
            try:
                publish_one(spark, stored, pub, None if labels is None else labels.get(pub.pair_id, set()))
            except Exception as exc:
                # One table's failure is reported on its row and must not stop the batch.
                pub.error = f"publish failed: {str(exc).splitlines()[0] if str(exc) else type(exc).__name__}"

    side_by_side(run, groups.values())


def published_items(spark: SparkSession, pubs: list[Publication]) -> DataFrame:
    """All that the primary destinations hold: ``schema_name, table_name, item, value``, item being line, header or marker."""
    pubs = [pub for pub in pubs if not pub.error]
    sidecars = []
    for pub in pubs:
        path = pub.destinations[0][1]
        header = read_header(spark, path)
        found = {"header": None if header is None else header.decode("utf-8"), "marker": read_marker(spark, path)}
        sidecars += [(pub.schema_name, pub.table_name, item, value) for item, value in found.items() if value is not None]
    lines = read_published(spark, pubs).filter(F.col("destination") == "primary")
    return lines.select("schema_name", "table_name", F.lit("line").alias("item"), F.col("line").alias("value")).unionByName(
        spark.createDataFrame(sidecars, "schema_name string, table_name string, item string, value string")
    )


def read_published(spark: SparkSession, pubs: list[Publication]) -> DataFrame:
    """Lines read back from every destination in one scan: ``destination, schema_name,
    table_name, snapshot_date, line``. Each file is mapped to its publication by folder."""
    paths = [path for pub in pubs if not pub.error for _, path in pub.destinations]
    dests = [(pub, label, path) for pub in pubs if not pub.error for label, path in pub.destinations]
    uris = side_by_side(lambda dest: hadoop.file_uri(spark, dest[2]), dests)
    dirs = [(uri, label, pub.schema_name, pub.table_name, pub.curr_date) for uri, (pub, label, _) in zip(uris, dests, strict=True)]
    empty = "destination string, schema_name string, table_name string, snapshot_date date, line string"
    if not dirs:
        return spark.createDataFrame([], empty)
    where = spark.createDataFrame(dirs, "_dir string, destination string, schema_name string, table_name string, "
                                        "snapshot_date date")
    lines = spark.read.text(paths).select(
        F.regexp_replace(F.col("_metadata.file_path"), "/[^/]*$", "").alias("_dir"), F.col("value").alias("line")
    )
    return lines.join(F.broadcast(where), "_dir").select("destination", "schema_name", "table_name", "snapshot_date", "line")
