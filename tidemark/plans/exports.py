"""Deltas of exported records whose text may hold line breaks or be null, published as Parquet.

Layout and order are those of text deltas: ``<out_root>/<YYYYMMDD>T/<schema>/<table>/`` gets the data, then the header
file as it is, then the marker with the number of distinct new rows.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import parse_day, strict_day
from tidemark.operators.bag import expand_copies
from tidemark.plans import publish
from tidemark.session import run_folder
from tidemark.sources import hadoop
from tidemark.sources.backups import HEADER_FILE, TABLE
from tidemark.sources.tables import read_table

COUNTED = "record_id bigint, line string, copies bigint, target int"


def stored_headers(raw_files: DataFrame, day: _dt.date) -> DataFrame:
    """``schema_name, table_name, content`` of the header files of ``day``, from whole files by their path."""
    parts = F.split("file_path", "/")
    named = raw_files.select(strict_day(parts[0]).alias("day"), parts[1].alias("schema_name"), parts[2].alias("table_name"),
                             parts[3].alias("_file"), "content")
    return named.filter((F.col("day") == F.lit(day)) & (F.col("_file") == HEADER_FILE)).select(*TABLE, "content")


def export_delta_counts(exports: DataFrame, prev: _dt.date, curr: _dt.date) -> DataFrame:
    """Distinct records of ``curr`` that equal none of ``prev`` by id and line, nulls equal: with their ``copies``."""
    rows = exports.filter(F.col("snapshot_date").isin([prev, curr]))
    counts = rows.groupBy(*TABLE, "record_id", "line").agg(
        F.count_if(F.col("snapshot_date") == F.lit(curr)).alias("copies"), F.max(F.col("snapshot_date") == F.lit(prev)).alias("_before")
    )
    return counts.filter((F.col("copies") > 0) & ~F.col("_before")).drop("_before")


def publish_export_deltas(
    spark: SparkSession, exports: DataFrame, headers: DataFrame, prev, curr, out_root: str, work_root: str
) -> DataFrame:
    """Publish the delta of every table with an export on both dates and a header on ``curr``; others publish nothing.

    Returns what the destinations hold: ``schema_name, table_name, snapshot_date, record_id, line``.
    """
    p, c = parse_day(prev, "prev date"), parse_day(curr, "curr date")
    dates = exports.filter(F.col("snapshot_date").isin([p, c])).groupBy(*TABLE).agg(F.count_distinct("snapshot_date").alias("n"))
    ready = dates.filter(F.col("n") == len({p, c})).join(headers, TABLE).select(*TABLE, "content").collect()  # one row for each table
    targets = [(i, s, t, bytes(h), publish.primary_location(out_root, s, t, c)) for i, (s, t, h) in enumerate(sorted(ready))]
    names = spark.createDataFrame([(i, s, t) for i, s, t, *_ in targets], "target int, schema_name string, table_name string")
    delta = f"{work_root}/delta"
    export_delta_counts(exports, p, c).join(names, TABLE).select("record_id", "line", "copies", "target").hint(
        "rebalance", "target").write.partitionBy("target").parquet(delta)
    stored = spark.read.schema(COUNTED).parquet(delta)
    size = F.sum((F.coalesce(F.octet_length("line"), F.lit(0)) + 16) * F.col("copies"))
    sizes = {r["target"]: (r["n"], r["size"]) for r in stored.groupBy("target").agg(F.count("*").alias("n"), size.alias("size")).collect()}

    def write(target: tuple) -> None:
        i, _, _, header, path = target
        distinct, size = sizes.get(i, (0, 0))
        rows = expand_copies(stored.filter(F.col("target") == i), spread=publish.output_files(size)).select("record_id", "line")
        rows.write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
        publish.write_header(spark, path, header)
        publish.write_marker(spark, path, distinct)

    with ThreadPoolExecutor(max_workers=publish.PUBLISH_THREADS) as pool:
        list(pool.map(write, targets))
    found = "schema_name string, table_name string, snapshot_date date, record_id bigint, line string"
    if not targets:
        return spark.createDataFrame([], found)
    where = spark.createDataFrame([(hadoop.file_uri(spark, path), s, t) for _, s, t, _, path in targets],
                                  "_dir string, schema_name string, table_name string")
    rows = spark.read.schema("record_id bigint, line string").parquet(*(t[-1] for t in targets))
    placed = rows.withColumn("_dir", F.regexp_replace(F.col("_metadata.file_path"), "/[^/]*$", ""))
    return placed.join(where, "_dir").select(*TABLE, F.lit(c).alias("snapshot_date"), "record_id", "line")


def run_keyed_delta_parquet(spark: SparkSession, source_dir: str, prev, curr) -> DataFrame:
    work = run_folder(spark, "export-deltas")
    headers = stored_headers(read_table(spark, source_dir, "raw_files"), parse_day(curr, "curr date"))
    return publish_export_deltas(spark, read_table(spark, source_dir, "record_exports"), headers, prev, curr, f"{work}/out", work)


KEYED_DELTA_PARQUET_SQL = """
WITH ready AS (
    SELECT e.schema_name, e.table_name FROM record_exports e
    WHERE e.snapshot_date IN (DATE '{prev}', DATE '{curr}') AND EXISTS (
        SELECT 1 FROM raw_files r
        WHERE r.file_path = strftime(DATE '{curr}', '%Y%m%d') || '/' || e.schema_name || '/' || e.table_name || '/_HEADER_000')
    GROUP BY ALL HAVING count(DISTINCT e.snapshot_date) = 2
)
SELECT c.schema_name, c.table_name, c.snapshot_date, c.record_id, c.line
FROM record_exports c JOIN ready USING (schema_name, table_name)
WHERE c.snapshot_date = DATE '{curr}' AND NOT EXISTS (
    SELECT 1 FROM record_exports p
    WHERE p.schema_name = c.schema_name AND p.table_name = c.table_name AND p.snapshot_date = DATE '{prev}'
      AND p.record_id = c.record_id AND p.line IS NOT DISTINCT FROM c.line)"""
