"""Runnable queries over a typed member export (``member_snapshots``: one row per live
member per day): typed deltas, keyed change classes, a versioned history kept in a stored
table, and text export of typed deltas so the text tools can carry them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import day_label, day_range
from tidemark.operators import typed
from tidemark.operators.bag import count_copies
from tidemark.plans import publish
from tidemark.session import run_folder
from tidemark.sources.tables import read_table

KEY = "member_id"


def _members(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "member_snapshots")


def run_typed_row_fingerprint(spark: SparkSession, source_dir: str) -> DataFrame:
    return typed.typed_row_fingerprint(_members(spark, source_dir), KEY)


def run_typed_snapshot_diff(spark: SparkSession, source_dir: str, prev, curr) -> DataFrame:
    return typed.typed_pair_diff(_members(spark, source_dir), prev, curr)


def run_typed_removed_rows(spark: SparkSession, source_dir: str, prev, curr) -> DataFrame:
    return typed.typed_pair_diff(_members(spark, source_dir), curr, prev)


def run_typed_daily_deltas(spark: SparkSession, source_dir: str, first, last) -> DataFrame:
    return typed.typed_daily_deltas(_members(spark, source_dir), first, last)


def run_typed_keyed_changes(spark: SparkSession, source_dir: str, first, last) -> DataFrame:
    return typed.typed_keyed_changes(_members(spark, source_dir), first, last, KEY)


# --- versioned history ---------------------------------------------------------------------


class AmbiguousDayError(ValueError):
    """A member has two different rows on one day, so no single version can be chosen."""


def check_one_version_per_day(rows: DataFrame, key: str = KEY, listed: int = 1000) -> None:
    """Raise :class:`AmbiguousDayError` naming every member with two distinct rows on one day.

    More than ``listed`` of them are named in a table, whose folder the error gives.
    """
    spark = rows.sparkSession
    bad = (
        typed.with_fingerprint(rows)
        .groupBy(typed.DATE, key)
        .agg(F.count_distinct("fingerprint").alias("versions"))
        .filter(F.col("versions") > 1)
    )
    folder = run_folder(spark, "ambiguous-members")
    bad.write.parquet(folder)
    found = spark.read.schema(bad.schema).parquet(folder)
    n = found.count()
    if n > listed:
        raise AmbiguousDayError(f"several distinct rows for one member on one day: {n} cases, listed in {folder}")
    if n:
        named = ", ".join(f"{key} {r[key]} on {r[typed.DATE]}" for r in found.orderBy(typed.DATE, key).collect())
        raise AmbiguousDayError(f"several distinct rows for one member on one day: {named}")


def scd2_merge_day(open_versions: DataFrame, day_rows: DataFrame, day: _dt.date, key: str = KEY):
    """Merge one day's rows into the open versions.

    ``open_versions``: ``valid_from, <key>, <values...>, fingerprint`` (all still open);
    ``day_rows``: one row per ``key`` present on ``day`` with its ``fingerprint``.
    Returns ``(open, closed)``: the versions open after ``day``, and the versions closed by
    it (``valid_to = day``, the day after their last day).
    """
    value_cols = [c for c in day_rows.columns if c not in (typed.DATE, "fingerprint")]
    o = open_versions.alias("o")
    d = day_rows.alias("d")
    j = o.join(d, F.col(f"o.{key}") == F.col(f"d.{key}"), "full_outer")
    same = F.col("o.fingerprint") == F.col("d.fingerprint")
    has_o, has_d = F.col(f"o.{key}").isNotNull(), F.col(f"d.{key}").isNotNull()
    keep = j.filter(has_o & has_d & same).select("o.*")
    opened = j.filter(has_d & ~(has_o & same)).select(
        F.lit(day).alias("valid_from"), *[F.col(f"d.{c}").alias(c) for c in value_cols], F.col("d.fingerprint")
    )
    closed = j.filter(has_o & ~(has_d & same)).select("o.*").withColumn("valid_to", F.lit(day))
    return keep.unionByName(opened), closed


def member_scd2_history(spark: SparkSession, rows: DataFrame, first, last, store: str, key: str = KEY) -> DataFrame:
    """Versioned history of members over the days ``first..last``, merged day by day into a
    stored table under ``store``: closed versions are appended once per day (a rerun of a
    day replaces that day's folder), open versions are rewritten per day. Returns
    ``valid_from, valid_to, <key>, <values...>``, ``valid_to`` null for versions still open
    on the last day."""
    days = day_range(first, last)
    check_one_version_per_day(rows.filter(F.col(typed.DATE).between(days[0], days[-1])), key)
    value_cols = [c for c in rows.columns if c != typed.DATE]
    fp = typed.with_fingerprint(rows).dropDuplicates([typed.DATE, key, "fingerprint"])
    schema = fp.select(F.lit(days[0]).alias("valid_from"), *value_cols, "fingerprint").schema
    open_v = spark.createDataFrame([], schema)
    for day in days:
        day_rows = fp.filter(F.col(typed.DATE) == F.lit(day)).drop(typed.DATE)
        new_open, closed = scd2_merge_day(open_v, day_rows, day, key)
        closed.write.mode("overwrite").parquet(f"{store}/closed/day={day_label(day)}")
        new_open.write.mode("overwrite").parquet(f"{store}/open/day={day_label(day)}")
        open_v = spark.read.parquet(f"{store}/open/day={day_label(day)}")
    closed_all = spark.read.parquet(*[f"{store}/closed/day={day_label(d)}" for d in days])
    history = closed_all.drop("day").unionByName(open_v.withColumn("valid_to", F.lit(None).cast("date")))
    return history.select("valid_from", "valid_to", *value_cols)


def run_member_scd2_history(spark: SparkSession, source_dir: str, first, last) -> DataFrame:
    store = f"{run_folder(spark, 'member-history')}/history"
    return member_scd2_history(spark, _members(spark, source_dir), first, last, store)


# --- text export ---------------------------------------------------------------------------


def typed_text_export(spark: SparkSession, rows: DataFrame, first, last, out_root: str) -> DataFrame:
    """Publish each day's typed delta as text lines (one JSON line per row) under
    ``<out_root>/<YYYYMMDD>T/members/``, with the column names as header and the distinct
    line count as marker, and return ``snapshot_date, line`` read back."""
    deltas = typed.typed_daily_deltas(rows, first, last)
    lines = deltas.select(typed.DATE, typed.text_line(deltas).alias("line"))
    counted = count_copies(lines, [typed.DATE, "line"]).withColumn("pair_id", F.unix_date(typed.DATE))
    stored = publish.store_counts(counted, f"{out_root}/_work/counts")
    stats = publish.size_stats(stored)
    header = ("|".join(sorted(typed.value_columns(rows))) + "\n").encode()
    pubs = []
    for day in day_range(first, last)[1:]:
        pid = (day - _dt.date(1970, 1, 1)).days
        n, d, b = stats.get(pid, (0, 0, 0))
        pub = publish.Publication(pid, "export", "members", day - _dt.timedelta(days=1), day, header,
                                  rows_written=n, distinct_new=d, text_bytes=b)
        pub.destinations = [("primary", publish.primary_location(out_root, "export", "members", day))]
        pubs.append(pub)
    publish.publish_all(spark, stored, pubs)
    return publish.read_published(spark, pubs).select("snapshot_date", "line")


def run_typed_text_export(spark: SparkSession, source_dir: str, first, last) -> DataFrame:
    out = f"{run_folder(spark, 'typed-text-export')}/out"
    return typed_text_export(spark, _members(spark, source_dir), first, last, out)


# --- result SQL (DuckDB) ----------------------------------------------------------------

_EQUAL = " AND ".join(
    f"a.{c} IS NOT DISTINCT FROM b.{c}"
    for c in ("member_id", "handle", "email", "score", "joined_at", "last_seen", "tags", "address")
)

TYPED_SNAPSHOT_DIFF_SQL = f"""
SELECT a.* FROM member_snapshots a
WHERE a.snapshot_date = DATE '{{curr}}' AND NOT EXISTS (
    SELECT 1 FROM member_snapshots b WHERE b.snapshot_date = DATE '{{prev}}' AND {_EQUAL})"""

TYPED_REMOVED_ROWS_SQL = TYPED_SNAPSHOT_DIFF_SQL.replace("{curr}", "{x}").replace("{prev}", "{curr}").replace(
    "{x}", "{prev}"
)

TYPED_DAILY_DELTAS_SQL = f"""
SELECT a.* FROM member_snapshots a
WHERE a.snapshot_date BETWEEN DATE '{{first}}' + 1 AND DATE '{{last}}' AND NOT EXISTS (
    SELECT 1 FROM member_snapshots b WHERE b.snapshot_date = a.snapshot_date - 1 AND {_EQUAL})"""

TYPED_KEYED_CHANGES_SQL = f"""
WITH days AS (SELECT range::DATE AS d FROM range(DATE '{{first}}' + 1, DATE '{{last}}' + 1, INTERVAL 1 DAY)),
keys AS (
    SELECT DISTINCT days.d, m.member_id FROM days JOIN member_snapshots m
      ON m.snapshot_date = days.d OR m.snapshot_date = days.d - 1
),
flags AS (
    SELECT k.d, k.member_id,
        EXISTS (SELECT 1 FROM member_snapshots a WHERE a.snapshot_date = k.d AND a.member_id = k.member_id) AS on_day,
        EXISTS (SELECT 1 FROM member_snapshots a WHERE a.snapshot_date = k.d - 1 AND a.member_id = k.member_id)
            AS on_prev,
        EXISTS (SELECT 1 FROM member_snapshots a WHERE a.snapshot_date = k.d AND a.member_id = k.member_id
                AND NOT EXISTS (SELECT 1 FROM member_snapshots b WHERE b.snapshot_date = k.d - 1 AND {_EQUAL}))
        OR EXISTS (SELECT 1 FROM member_snapshots a WHERE a.snapshot_date = k.d - 1 AND a.member_id = k.member_id
                AND NOT EXISTS (SELECT 1 FROM member_snapshots b WHERE b.snapshot_date = k.d AND {_EQUAL}))
            AS differs
    FROM keys k
)
SELECT d AS snapshot_date, member_id,
       CASE WHEN on_day AND NOT on_prev THEN 'insert' WHEN on_prev AND NOT on_day THEN 'delete' ELSE 'update' END
           AS change
FROM flags WHERE NOT (on_day AND on_prev) OR differs"""
