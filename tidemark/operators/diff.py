"""Deltas between two backups of each table.

The delta of table T from backup P to backup C is every line of C whose value occurs
nowhere in P, repeated as often as it occurs in C. Lines compare exactly (case, spaces,
Unicode as stored). This is neither ``EXCEPT`` (which drops C's repeats) nor
``EXCEPT ALL`` (which lets a line through when C has more copies than P).

Plan: one grouped count over the lines of both dates, keyed by ``(schema, table, line)``,
with one counter per date. Spark pre-aggregates before the shuffle, so the diff costs a
single exchange of distinct lines per map task and hot lines collapse early; the result is
then filtered to lines absent from P and expanded back to C's copies. Only the two dates'
row groups are read (the date filter reaches the Parquet scan).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import parse_day, resolve_pair
from tidemark.functions.fingerprint import line_fingerprint
from tidemark.operators.bag import count_copies, expand_copies, join_by_backup
from tidemark.sources.backups import BACKUP, TABLE, catalog, data_lines, existing_backups
from tidemark.sources.tables import BackupSource


class MissingBackupError(RuntimeError):
    """A requested backup has no files at all."""


def tables_with_backups(src: BackupSource, days: list[_dt.date]) -> DataFrame:
    """``schema_name, table_name`` of tables having a backup on every one of ``days``."""
    wanted = sorted(set(days))
    labels = [d.strftime("%Y%m%d") for d in wanted]
    present = src.files.filter(F.col("dump_dir").isin(labels)).groupBy(*TABLE).agg(
        F.count_distinct("dump_dir").alias("_days")
    )
    return present.filter(F.col("_days") == len(labels)).select(*TABLE)


def line_pair_counts(src: BackupSource, prev: _dt.date, curr: _dt.date) -> DataFrame:
    """``schema_name, table_name, line, prev_copies, curr_copies`` for tables with both backups."""
    lines = data_lines(src.lines).filter(F.col("snapshot_date").isin(sorted({prev, curr})))
    counts = lines.groupBy(*TABLE, "line").agg(
        F.count_if(F.col("snapshot_date") == F.lit(prev)).alias("prev_copies"),
        F.count_if(F.col("snapshot_date") == F.lit(curr)).alias("curr_copies"),
    )
    return counts.join(tables_with_backups(src, [prev, curr]), TABLE, "left_semi")


def new_line_counts(src: BackupSource, prev, curr) -> DataFrame:
    """Distinct delta lines with their copies in C: ``schema_name, table_name, line, copies``."""
    p, c = parse_day(prev, "prev date"), parse_day(curr, "curr date")
    return (
        line_pair_counts(src, p, c)
        .filter((F.col("curr_copies") > 0) & (F.col("prev_copies") == 0))
        .select(*TABLE, "line", F.col("curr_copies").alias("copies"))
    )


def snapshot_diff(src: BackupSource, prev, curr, spread: bool = True) -> DataFrame:
    """Lines of each table's backup on ``curr`` that occur nowhere in its backup on ``prev``."""
    c = parse_day(curr, "curr date")
    return expand_copies(new_line_counts(src, prev, curr), spread=spread).select(
        *TABLE, F.lit(c).alias("snapshot_date"), "line"
    )


def removed_rows(src: BackupSource, prev, curr, spread: bool = True) -> DataFrame:
    """Lines of the ``prev`` backup that no longer occur in ``curr``: the diff with dates swapped."""
    p = parse_day(prev, "prev date")
    return expand_copies(new_line_counts(src, curr, prev), spread=spread).select(
        *TABLE, F.lit(p).alias("snapshot_date"), "line"
    )


def delta_count(src: BackupSource, prev, curr) -> DataFrame:
    """Per table with both backups: ``rows_written`` (with repeats) and ``distinct_new``."""
    p, c = parse_day(prev, "prev date"), parse_day(curr, "curr date")
    sums = new_line_counts(src, p, c).groupBy(*TABLE).agg(
        F.sum("copies").cast("bigint").alias("rows_written"), F.count(F.lit(1)).alias("distinct_new")
    )
    return (
        tables_with_backups(src, [p, c])
        .join(sums, TABLE, "left")
        .select(
            *TABLE,
            F.coalesce("rows_written", F.lit(0)).cast("bigint").alias("rows_written"),
            F.coalesce("distinct_new", F.lit(0)).cast("bigint").alias("distinct_new"),
        )
    )


# --- fingerprint form: compare 256-bit line fingerprints instead of whole lines -------------


def fingerprinted_lines(src: BackupSource, days: list[_dt.date]) -> DataFrame:
    return data_lines(src.lines).filter(F.col("snapshot_date").isin(sorted(set(days)))).withColumn(
        "fingerprint", line_fingerprint("line")
    )


def new_fingerprints(src: BackupSource, prev, curr) -> DataFrame:
    """Distinct fingerprints of ``curr``'s lines that are no fingerprint of any ``prev`` line.

    The grouped shuffle carries only the 64-character fingerprint, never the line.
    """
    p, c = parse_day(prev, "prev date"), parse_day(curr, "curr date")
    keyed = fingerprinted_lines(src, [p, c]).groupBy(*TABLE, "fingerprint").agg(
        F.max(F.col("snapshot_date") == F.lit(p)).alias("_in_prev"),
        F.max(F.col("snapshot_date") == F.lit(c)).alias("_in_curr"),
    )
    return (
        keyed.filter(F.col("_in_curr") & ~F.col("_in_prev"))
        .join(tables_with_backups(src, [p, c]), TABLE, "left_semi")
        .select(*TABLE, "fingerprint")
    )


def rows_for_fingerprints(src: BackupSource, curr, keys: DataFrame, spread: bool = True) -> DataFrame:
    """Lines of ``curr`` whose fingerprint is in ``keys`` (``schema_name, table_name,
    fingerprint``), each as often as it occurs in ``curr``.

    ``curr``'s repeats are counted first, so the semi join sees each line once.
    """
    c = parse_day(curr, "curr date")
    counted = count_copies(fingerprinted_lines(src, [c]), [*TABLE, "fingerprint", "line"])
    found = counted.join(keys.select(*TABLE, "fingerprint"), [*TABLE, "fingerprint"], "left_semi")
    return expand_copies(found.select(*TABLE, "line", "copies"), spread=spread).select(
        *TABLE, F.lit(c).alias("snapshot_date"), "line"
    )


def snapshot_diff_hashed(src: BackupSource, prev, curr, spread: bool = True) -> DataFrame:
    """The delta found by fingerprint: ``curr``'s lines whose fingerprint no ``prev`` line has.

    The earlier side shuffles its distinct fingerprints only, never a line. The later side is
    counted by fingerprint in the same shuffle that the comparison needs; the fingerprint
    comes with each result line.
    """
    p, c = parse_day(prev, "prev date"), parse_day(curr, "curr date")
    key = [*TABLE, "fingerprint"]
    later = fingerprinted_lines(src, [c]).groupBy(key).agg(F.min("line").alias("line"), F.count(F.lit(1)).alias("copies"))
    earlier = fingerprinted_lines(src, [p]).select(key).distinct()
    new = later.join(earlier, key, "left_anti").join(tables_with_backups(src, [p, c]), TABLE, "left_semi")
    return expand_copies(new.select(*TABLE, "line", "fingerprint", "copies"), spread=spread).select(
        *TABLE, F.lit(c).alias("snapshot_date"), "line", "fingerprint"
    )


# --- reading backups ------------------------------------------------------------------------


def snapshot_scan(src: BackupSource) -> DataFrame:
    """Every data line of every backup, repeats kept, never trimmed or parsed."""
    return data_lines(src.lines).select(*TABLE, "snapshot_date", "line")


def row_fingerprint(src: BackupSource) -> DataFrame:
    """Every data line with the SHA-256 fingerprint of its UTF-8 bytes."""
    return snapshot_scan(src).withColumn("fingerprint", line_fingerprint("line"))


def key_projection(src: BackupSource) -> DataFrame:
    """Distinct line fingerprints of each existing backup (``hash_diff``)."""
    keys = data_lines(src.lines).select(*BACKUP, line_fingerprint("line").alias("hash_diff")).distinct()
    return join_by_backup(keys, existing_backups(src.files), "left_semi", by="hash_diff").select(*BACKUP, "hash_diff")


def split_table_ref(table_ref: str) -> tuple[str, str]:
    ref = table_ref.strip()
    parts = ref.split(".")
    if len(parts) != 2 or not all(parts):
        raise ValueError(f"table {table_ref!r} is not of the form schema.table")
    return parts[0], parts[1]


def require_backups(src: BackupSource, schema: str, table: str, days: list[_dt.date]) -> None:
    """Raise :class:`MissingBackupError` naming the first of ``days`` without a backup.

    Looks up at most ``len(days)`` rows of the (small) listing aggregate.
    """
    found = {
        r["snapshot_date"]
        for r in existing_backups(src.files)
        .filter(
            (F.col("schema_name") == schema) & (F.col("table_name") == table) & F.col("snapshot_date").isin(days)
        )
        .collect()
    }
    for d in days:
        if d not in found:
            raise MissingBackupError(f"no backup of {schema}.{table} on {d:%Y%m%d}")


def snapshot_select(src: BackupSource, table_ref: str, prev=None, curr=None) -> DataFrame:
    """Lines of one table's backups on two dates, each tagged with its date.

    Dates are ``YYYYMMDD`` (curr defaults to today UTC, prev to the day before curr). A bad
    date or a missing backup fails here, naming it; an existing empty backup gives no rows.
    """
    schema, table = split_table_ref(table_ref)
    p, c = resolve_pair(prev, curr)
    require_backups(src, schema, table, [p, c])
    return (
        data_lines(src.lines)
        .filter((F.col("schema_name") == schema) & (F.col("table_name") == table))
        .filter(F.col("snapshot_date").isin(sorted({p, c})))
        .select("snapshot_date", "line")
    )


# --- many pairs at once ---------------------------------------------------------------------
#
# A *pairs* DataFrame asks for several deltas in one job: ``pair_id, schema_name,
# table_name, prev_date, curr_date``. It is small (one row per requested delta) and joins
# the data on ``(table, date)``; adaptive execution broadcasts it when its measured size
# allows, otherwise it is shuffled like any other side.


def pair_status(src: BackupSource, pairs: DataFrame) -> DataFrame:
    """Per pair: ``status`` ``ok`` or ``failed`` and the first ``error`` that applies:
    'prev backup missing', 'curr backup missing', 'curr header missing'."""
    cat = catalog(src.files).select(*BACKUP, "has_header")
    prev = cat.select(*TABLE, F.col("snapshot_date").alias("prev_date"), F.lit(True).alias("_p"))
    curr = cat.select(*TABLE, F.col("snapshot_date").alias("curr_date"), F.lit(True).alias("_c"),
                      F.col("has_header").alias("_h"))
    j = pairs.join(prev, [*TABLE, "prev_date"], "left").join(curr, [*TABLE, "curr_date"], "left")
    error = (
        F.when(F.col("_p").isNull(), F.lit("prev backup missing"))
        .when(F.col("_c").isNull(), F.lit("curr backup missing"))
        .when(~F.col("_h"), F.lit("curr header missing"))
    )
    return j.select(
        *pairs.columns,
        F.when(error.isNull(), F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
        error.alias("error"),
    )


def pair_deltas_from_index(index: DataFrame, pairs: DataFrame, tasks: int | None = None) -> DataFrame:
    """New lines per pair from fingerprint indexes: ``pair_id, schema_name, table_name,
    line, fingerprint, copies``.

    ``index`` holds distinct lines with copies per backup, so each side of the comparison
    sees every key once a backup; only the fingerprint column of the earlier backups is read.
    Every backup is shuffled once, however many pairs name it: lines are dealt by fingerprint
    into ``tasks`` parts, and meet the pairs, sent to all tasks, after that. Callers that know
    the number of lines set ``tasks``, so that the share of one task stays the same in a larger
    archive; by default it is the session's number of shuffle partitions.
    """
    key = [*TABLE, "fingerprint"]
    deal = [*([tasks] if tasks else []), *key]
    asked = F.broadcast(pairs.select("pair_id", *TABLE, F.col("curr_date").alias("snapshot_date"), "prev_date"))
    before = F.broadcast(pairs.select(*TABLE, F.col("prev_date").alias("snapshot_date")))
    earlier = index.select(*BACKUP, "fingerprint").join(before, BACKUP, "left_semi").repartition(*deal).alias("earlier")
    later = index.join(asked.select(*BACKUP), BACKUP, "left_semi").repartition(*deal).join(asked, BACKUP).alias("later")
    # The day is compared by a difference: as a key of the join it would have the lines of each pair dealt again.
    same = [F.col(f"later.{k}") == F.col(f"earlier.{k}") for k in key]
    same.append(F.date_diff("later.prev_date", "earlier.snapshot_date") == 0)
    return later.join(earlier, same, "left_anti").select("pair_id", *TABLE, "line", "fingerprint", "copies")


def pair_deltas_from_lines(src: BackupSource, pairs: DataFrame) -> DataFrame:
    """New lines per pair straight from the lines: ``pair_id, schema_name, table_name, line,
    copies``. One scan and one grouped count over both dates of every pair; the pairs are sent
    to all tasks, so that repeats are counted before any line is shuffled."""
    sides = [
        pairs.select("pair_id", *TABLE, F.col(day).alias("snapshot_date"), F.lit(day == "curr_date").alias("_later"))
        for day in ("curr_date", "prev_date")
    ]
    counted = data_lines(src.lines).join(F.broadcast(sides[0].unionByName(sides[1])), BACKUP).groupBy("pair_id", *TABLE, "line").agg(
        F.count_if("_later").alias("copies"), F.count_if(~F.col("_later")).alias("_prev")
    )
    return counted.filter((F.col("copies") > 0) & (F.col("_prev") == 0)).select("pair_id", *TABLE, "line", "copies")
