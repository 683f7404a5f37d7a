"""Deltas across a change of a table's header.

When a field is added, dropped or moved, every stored line changes, and a plain delta reports them all. Here only the
fields that both headers have are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.bag import count_copies, expand_copies, join_by_backup
from tidemark.sources.backups import BACKUP, TABLE, data_lines, header_lines


def _fields(line: str) -> Column:
    return F.split(line, r"\|", -1)


def named_fields(lines: DataFrame, needed: list[str]) -> DataFrame:
    """``names``, the fields of each backup's header, for backups with one distinct header that has all ``needed`` once."""
    headers = header_lines(lines).groupBy(*BACKUP).agg(F.min("header").alias("h"), F.max("header").alias("_other")).filter("h = _other")
    names = headers.select(*BACKUP, _fields("h").alias("names"))
    for name in needed:
        names = names.filter(F.size(F.filter("names", lambda x: x == name)) == 1)
    return names


def field(name: str, values: str = "_fields", names: str = "names") -> Column:
    """The value of field ``name``, where ``values`` are a line's fields in the order of ``names``; null without it."""
    return F.get(values, F.array_position(names, name).cast("int") - 1)


def layout_changes(lines: DataFrame) -> DataFrame:
    """Backups whose header differs from that of the day before.

    Columns: the backup, ``fields`` and ``prev_fields`` (how many each header has), ``places`` and ``prev_places`` (where
    the shared fields stand in each, in one order). Names shared are those that occur once in both, matched exactly. A
    backup without a header, or with several different ones, is left out.
    """
    headers = header_lines(lines).groupBy(*BACKUP).agg(F.min("header").alias("h"), F.max("header").alias("_other")).filter("h = _other")
    names = headers.select(*BACKUP, "h", _fields("h").alias("n"))
    before = names.select(*TABLE, F.date_add("snapshot_date", 1).alias("snapshot_date"), F.col("h").alias("_h"), F.col("n").alias("_n"))

    def once(name: Column, names: str) -> Column:
        return F.size(F.filter(names, lambda x: x == name)) == 1

    shared = F.filter("n", lambda name: once(name, "n") & once(name, "_n"))
    return names.join(before, BACKUP).filter("h != _h").withColumn("_shared", shared).select(
        *BACKUP, F.size("n").alias("fields"), F.size("_n").alias("prev_fields"),
        F.transform("_shared", lambda name: F.array_position("n", name)).alias("places"),
        F.transform("_shared", lambda name: F.array_position("_n", name)).alias("prev_places"),
    )


def layout_change_delta(lines: DataFrame) -> DataFrame:
    """Lines of a backup with a new header whose shared fields together equal those of no line of the day before.

    Repeats are kept, values compare exactly. A line with more or fewer fields than its header equals no other. Without
    shared fields all lines are returned. Columns: ``schema_name, table_name, snapshot_date, line``.
    """
    changes = layout_changes(lines)
    counts = count_copies(data_lines(lines), [*BACKUP, "line"])

    def values(fields: str, places: str) -> Column:
        """The shared values as one text, which is unambiguous as no value holds the separator."""
        whole = (F.size("_f") == F.col(fields)) & (F.size(places) > 0)
        return F.when(whole, F.array_join(F.transform(places, lambda i: F.element_at("_f", i.cast("int"))), "|"))

    later = join_by_backup(counts, changes).withColumn("_f", _fields("line")).withColumn("_key", values("fields", "places"))
    day_before = changes.withColumn("snapshot_date", F.date_sub("snapshot_date", 1))
    earlier = join_by_backup(counts, day_before).withColumn("_f", _fields("line")).select(
        *TABLE, F.date_add("snapshot_date", 1).alias("snapshot_date"), values("prev_fields", "prev_places").alias("_key")
    ).distinct()
    # A null key equals nothing, on either side.
    new = later.select(*BACKUP, "line", "copies", "_key").join(earlier, [*BACKUP, "_key"], "left_anti")
    return expand_copies(new.select(*BACKUP, "line", "copies"))
