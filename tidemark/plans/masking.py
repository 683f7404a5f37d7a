"""Deltas for readers who may match records but not see personal data.

Chosen fields are replaced by pseudonyms: the SHA-256 of a secret and the value. Equal values get equal pseudonyms in
every table and on every day, so records still join. The secret stands in query plans, and so in Spark's event log:
whoever reads that log can test guesses. A line that doesn't have as many fields as its header can't be masked safely.
It is held back, in a folder of its own that isn't published.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.bag import join_by_backup
from tidemark.operators.history import daily_new_counts, day_pairs
from tidemark.operators.layout import named_fields
from tidemark.plans import jobs, publish
from tidemark.plans.sql import BACKUP_CTES, DAILY_DELTA_CTE, DAY_PAIRS_CTE
from tidemark.session import run_folder
from tidemark.sources.backups import BACKUP, TABLE
from tidemark.sources.tables import BackupSource, read_backup_tables

FOUND = "line string, copies bigint, pair_id bigint, fits boolean"


def mask_fields(fields: Column, names: Column, masked: list[str], secret: str) -> Column:
    """The line made of ``fields``, with the non-empty values of those named in ``masked`` replaced by pseudonyms."""

    def value(text: Column, at: Column) -> Column:
        pseudonym = F.sha2(F.concat(F.lit(secret), text), 256)
        return F.when(F.get(names, at).isin(masked) & (text != ""), pseudonym).otherwise(text)

    return F.array_join(F.transform(fields, value), "|")


def publish_masked_deltas(
    spark: SparkSession, src: BackupSource, table_name: str, masked: list[str], secret: str, first, last, out_root: str,
    held_root: str,
) -> DataFrame:
    """Publish each day's new lines of all tables called ``table_name``, with the fields ``masked`` replaced.

    A day is published if there is a backup of the day before and its one header has all ``masked`` fields once. Data,
    header and marker lie as for any delta. Lines held back go to ``held_root`` as Parquet, unmasked, with their
    ``copies``. Returns what was published: ``schema_name, table_name, snapshot_date, line``.
    """
    only = dataclasses.replace(src, lines=src.lines.filter(F.col("table_name") == table_name),
                               files=src.files.filter(F.col("table_name") == table_name))
    names = named_fields(only.lines, masked)
    ready = day_pairs(only, first, last).join(names, BACKUP, "left_semi")
    rows = sorted(map(tuple, ready.select(*BACKUP).collect()))  # one for each table and day to publish
    if not rows:
        return publish.read_published(spark, []).select(*BACKUP, "line")
    work = run_folder(spark, "masked-deltas")
    pairs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "pair_id bigint, schema_name string, table_name string, snapshot_date date")

    lines = join_by_backup(daily_new_counts(only, first, last), names.join(pairs, BACKUP)).withColumn("_fields", F.split("line", r"\|", -1))
    fits = F.size("_fields") == F.size("names")
    line = F.when(fits, mask_fields(F.col("_fields"), F.col("names"), masked, secret)).otherwise(F.col("line"))
    found = lines.select(line.alias("line"), "copies", fits.alias("fits"), "pair_id")
    found.hint("rebalance", "pair_id").sortWithinPartitions("fits", "pair_id").write.partitionBy("fits").parquet(f"{work}/found")
    found = spark.read.schema(FOUND).parquet(f"{work}/found")
    found.filter("NOT fits").join(pairs, "pair_id").select(*BACKUP, "line", "copies").write.mode("overwrite").parquet(held_root)

    stored = found.filter("fits").select("line", "copies", "pair_id")
    stats = publish.size_stats(stored)
    headers = jobs.later_headers(only, pairs.withColumnRenamed("snapshot_date", "curr_date"))
    pubs = []
    for i, (schema, table, day) in enumerate(rows):
        written, distinct, size = stats.get(i, (0, 0, 0))
        where = [("primary", publish.primary_location(out_root, schema, table, day))]
        pubs.append(publish.Publication(i, schema, table, day, day, headers[i], where, written, distinct, size))
    publish.publish_all(spark, stored, pubs, stage=f"{work}/publish-stage")
    if broken := [x for x in pubs if x.error]:
        raise RuntimeError(f"{broken[0].schema_name}.{broken[0].table_name}: {broken[0].error}")
    return publish.read_published(spark, pubs).select(*TABLE, "snapshot_date", "line")


def run_masked_delta(spark: SparkSession, source_dir: str, first, last, secret: str) -> DataFrame:
    """New customer lines of every day, with names and e-mail addresses masked."""
    work = run_folder(spark, "masked-delta")
    src = read_backup_tables(spark, source_dir)
    return publish_masked_deltas(spark, src, "customers", ["name", "email"], secret, first, last, f"{work}/out", f"{work}/held-back")


MASKED_DELTA_SQL = "WITH" + BACKUP_CTES + "," + DAY_PAIRS_CTE + "," + DAILY_DELTA_CTE + """,
one_header AS (
    SELECT schema_name, table_name, snapshot_date, string_split(min(header), '|') AS names
    FROM headers WHERE table_name = 'customers' GROUP BY ALL HAVING min(header) = max(header)
),
parts AS (
    SELECT d.schema_name, d.table_name, d.snapshot_date, h.names, string_split(d.line, '|') AS v
    FROM daily_delta d JOIN one_header h USING (schema_name, table_name, snapshot_date)
    WHERE len(list_filter(h.names, lambda x: x = 'name')) = 1 AND len(list_filter(h.names, lambda x: x = 'email')) = 1
)
SELECT schema_name, table_name, snapshot_date, array_to_string(list_transform(v, lambda x, i:
    CASE WHEN x <> '' AND names[i] IN ('name', 'email') THEN sha256('{secret}' || x) ELSE x END), '|') AS line
FROM parts WHERE len(v) = len(names)"""
