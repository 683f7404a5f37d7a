"""Day-over-day views of a run of backups: daily deltas and each line's history.

All of them start from one pre-aggregated count per ``(table, day, line)`` and a window
per ``(table, line)`` ordered by day. After the count, a window partition holds at most
one row per day, however often the line repeats, so a hot line cannot overload a task.
The window gives each line's previous and next appearance, from which daily deltas,
removals, bag changes, first sightings and returns all follow without any self-join.

Days are given by the caller as a span; a day that has no backup is never compared.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import day_range
from tidemark.operators.bag import count_copies, expand_copies, join_by_backup
from tidemark.sources.backups import BACKUP, TABLE, data_lines, existing_backups
from tidemark.sources.tables import BackupSource


def _span(first, last) -> list[_dt.date]:
    days = day_range(first, last)
    if not days:
        raise ValueError(f"empty day span {first}..{last}")
    return days


def line_counts(src: BackupSource, first=None, last=None) -> DataFrame:
    """``schema_name, table_name, snapshot_date, line, copies`` (days within the span if given)."""
    lines = data_lines(src.lines)
    if first is not None:
        days = _span(first, last)
        lines = lines.filter(F.col("snapshot_date").between(days[0], days[-1]))
    return count_copies(lines, [*BACKUP, "line"])


def line_presence(counts: DataFrame) -> DataFrame:
    """Adds ``prev_seen`` / ``prev_copies`` / ``next_seen``: the line's neighbouring days."""
    w = Window.partitionBy(*TABLE, "line").orderBy("snapshot_date")
    return (
        counts.withColumn("prev_seen", F.lag("snapshot_date").over(w))
        .withColumn("prev_copies", F.lag("copies").over(w))
        .withColumn("next_seen", F.lead("snapshot_date").over(w))
    )


def day_pairs(src: BackupSource, first, last) -> DataFrame:
    """``schema_name, table_name, snapshot_date`` for days D after the first of the span
    where backups of both D and D-1 exist (a small listing aggregate)."""
    days = _span(first, last)
    b = existing_backups(src.files).filter(F.col("snapshot_date").between(days[0], days[-1]))
    prior = b.select(*TABLE, F.date_add("snapshot_date", 1).alias("snapshot_date"))
    return b.filter(F.col("snapshot_date") > F.lit(days[0])).join(prior, BACKUP, "left_semi")


def _is_new(col_prev_seen="prev_seen") -> F.Column:
    return F.col(col_prev_seen).isNull() | (F.col(col_prev_seen) != F.date_sub("snapshot_date", 1))


def daily_new_counts(src: BackupSource, first, last, presence: DataFrame | None = None) -> DataFrame:
    """Distinct lines of D absent from D-1, with their copies on D, for every day pair."""
    p = presence if presence is not None else line_presence(line_counts(src, first, last))
    return join_by_backup(p.filter(_is_new()), day_pairs(src, first, last), "left_semi").select(
        *BACKUP, "line", "copies"
    )


def daily_deltas(src: BackupSource, first, last, spread: bool = True) -> DataFrame:
    """Every line of D whose value occurs nowhere in D-1, repeated as in D, per day pair."""
    return expand_copies(daily_new_counts(src, first, last), spread=spread).select(*BACKUP, "line")


def daily_delta_sizes(src: BackupSource, first, last) -> DataFrame:
    """Per day pair: ``new_lines`` (with repeats), ``distinct_new`` and ``total_lines`` of D.

    Every day pair appears, with zeros for an empty delta.
    """
    counts = line_counts(src, first, last)
    presence = line_presence(counts)
    new = (
        daily_new_counts(src, first, last, presence)
        .groupBy(*BACKUP)
        .agg(F.sum("copies").alias("new_lines"), F.count(F.lit(1)).alias("distinct_new"))
    )
    totals = counts.groupBy(*BACKUP).agg(F.sum("copies").alias("total_lines"))
    return (
        day_pairs(src, first, last)
        .join(new, BACKUP, "left")
        .join(totals, BACKUP, "left")
        .select(
            *BACKUP,
            F.coalesce("new_lines", F.lit(0)).cast("bigint").alias("new_lines"),
            F.coalesce("distinct_new", F.lit(0)).cast("bigint").alias("distinct_new"),
            F.coalesce("total_lines", F.lit(0)).cast("bigint").alias("total_lines"),
        )
    )


def snapshot_equal(src: BackupSource, first, last) -> DataFrame:
    """Per day pair: ``no_new_lines``, ``same_set``, ``same_bag`` and ``same_count`` of D vs D-1."""
    counts = line_counts(src, first, last)
    p = line_presence(counts)
    yesterday = F.date_sub("snapshot_date", 1)
    per_day = p.select(
        *BACKUP,
        _is_new().alias("_new"),
        ((F.col("prev_seen") == yesterday) & (F.col("prev_copies") != F.col("copies"))).alias("_recount"),
        "copies",
    ).groupBy(*BACKUP).agg(
        F.count_if("_new").alias("new_distinct"),
        F.count_if("_recount").alias("recounted"),
        F.sum("copies").alias("total"),
    )
    # A line present on D-1 and not on D is a removal seen on day D.
    removed = (
        p.filter(F.col("next_seen").isNull() | (F.col("next_seen") != F.date_add("snapshot_date", 1)))
        .select(*TABLE, F.date_add("snapshot_date", 1).alias("snapshot_date"))
        .groupBy(*BACKUP)
        .agg(F.count(F.lit(1)).alias("removed_distinct"))
    )
    prior_total = per_day.select(*TABLE, F.date_add("snapshot_date", 1).alias("snapshot_date"),
                                 F.col("total").alias("prior_total"))
    j = (
        day_pairs(src, first, last)
        .join(per_day, BACKUP, "left")
        .join(removed, BACKUP, "left")
        .join(prior_total, BACKUP, "left")
        .fillna(0, ["new_distinct", "recounted", "total", "removed_distinct", "prior_total"])
    )
    no_new = F.col("new_distinct") == 0
    same_set = no_new & (F.col("removed_distinct") == 0)
    return j.select(
        *BACKUP,
        no_new.alias("no_new_lines"),
        same_set.alias("same_set"),
        (same_set & (F.col("recounted") == 0)).alias("same_bag"),
        (F.col("total") == F.col("prior_total")).alias("same_count"),
    )


def daily_churn(src: BackupSource, first, last) -> DataFrame:
    """Per day pair: lines added and removed (with repeats) and the net change in size.

    ``new_lines`` counts D's lines absent from D-1 (the daily delta), ``removed_lines``
    D-1's lines absent from D, ``net_change`` the difference of the two backups' line counts
    (so repeats gained or lost on lines present on both days show there only).
    """
    counts = line_counts(src, first, last)
    p = line_presence(counts)
    new = p.filter(_is_new()).groupBy(*BACKUP).agg(F.sum("copies").alias("new_lines"))
    removed = (
        p.filter(F.col("next_seen").isNull() | (F.col("next_seen") != F.date_add("snapshot_date", 1)))
        .select(*TABLE, F.date_add("snapshot_date", 1).alias("snapshot_date"), "copies")
        .groupBy(*BACKUP)
        .agg(F.sum("copies").alias("removed_lines"))
    )
    totals = counts.groupBy(*BACKUP).agg(F.sum("copies").alias("_total"))
    prior = totals.select(*TABLE, F.date_add("snapshot_date", 1).alias("snapshot_date"), F.col("_total").alias("_prior"))
    j = (
        day_pairs(src, first, last)
        .join(new, BACKUP, "left")
        .join(removed, BACKUP, "left")
        .join(totals, BACKUP, "left")
        .join(prior, BACKUP, "left")
        .fillna(0, ["new_lines", "removed_lines", "_total", "_prior"])
    )
    return j.select(
        *BACKUP,
        F.col("new_lines").cast("bigint").alias("new_lines"),
        F.col("removed_lines").cast("bigint").alias("removed_lines"),
        (F.col("_total") - F.col("_prior")).cast("bigint").alias("net_change"),
    )


def record_first_seen(src: BackupSource) -> DataFrame:
    """Per distinct line of each table: first backup date and number of dates with it."""
    return (
        line_counts(src)
        .groupBy(*TABLE, "line")
        .agg(F.min("snapshot_date").alias("first_seen"), F.count(F.lit(1)).cast("int").alias("days_seen"))
    )


def record_lifespan(src: BackupSource) -> DataFrame:
    """Per distinct line: first and last day, and how often it came back after being absent
    from the table's latest earlier existing backup."""
    p = line_presence(line_counts(src))
    wb = Window.partitionBy(*TABLE).orderBy("snapshot_date")
    prev_backup = existing_backups(src.files).withColumn("prev_backup", F.lag("snapshot_date").over(wb))
    returned = F.col("prev_seen").isNotNull() & F.col("prev_backup").isNotNull() & (
        F.col("prev_seen") < F.col("prev_backup")
    )
    return (
        p.join(prev_backup, BACKUP, "left")
        .groupBy(*TABLE, "line")
        .agg(
            F.min("snapshot_date").alias("first_seen"),
            F.max("snapshot_date").alias("last_seen"),
            F.count_if(returned).cast("int").alias("returns"),
        )
    )


def never_seen_before(src: BackupSource, spread: bool = True) -> DataFrame:
    """Lines of D found in no earlier backup of the table, for every D after its first date."""
    first_day = src.lines.groupBy(*TABLE).agg(F.min("snapshot_date").alias("_first"))
    fresh = (
        line_presence(line_counts(src))
        .filter(F.col("prev_seen").isNull())
        .join(first_day, TABLE)
        .filter(F.col("snapshot_date") > F.col("_first"))
        .select(*BACKUP, "line", "copies")
    )
    return expand_copies(fresh, spread=spread).select(*BACKUP, "line")


def duplicate_lines(src: BackupSource) -> DataFrame:
    """Lines occurring two or more times within one backup, with their number of copies."""
    return line_counts(src).filter(F.col("copies") >= 2).select(*BACKUP, "line", "copies")
