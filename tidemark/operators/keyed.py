"""Keyed views of tenant text records: a record's id is its text before the first ``|``.

Lines without ``|`` carry no id and are left out. Only schemas named ``tenant_*`` hold
keyed records. Change classes compare, per id, the sets of distinct lines on D and D-1;
changed fields split all versions at ``|`` and name the header fields that differ; the
current state keeps each id's latest line, upserted day by day from the daily deltas.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import day_range
from tidemark.operators.bag import join_by_backup
from tidemark.operators.history import day_pairs
from tidemark.sources.backups import BACKUP, TABLE, data_lines, header_lines
from tidemark.sources.tables import BackupSource

ID = "id"
TENANT_PREFIX = "tenant_"


def keyed_lines(lines: DataFrame) -> DataFrame:
    """Data lines of tenant schemas that have an id: adds ``id`` (text before the first ``|``)."""
    return (
        data_lines(lines)
        .filter(F.col("schema_name").startswith(TENANT_PREFIX) & (F.instr("line", "|") > 0))
        .withColumn(ID, F.substring_index("line", "|", 1))
    )


def keyed_change_classes(src: BackupSource, first, last) -> DataFrame:
    """Per table, day pair and id on either day: ``insert``, ``delete`` or ``update``."""
    days = day_range(first, last)
    k = keyed_lines(src.lines).filter(F.col("snapshot_date").between(days[0], days[-1]))
    today = k.select(*BACKUP, ID, "line", F.lit(1).alias("_d"), F.lit(0).alias("_y"))
    yesterday = k.select(*TABLE, F.date_add("snapshot_date", 1).alias("snapshot_date"), ID, "line",
                         F.lit(0).alias("_d"), F.lit(1).alias("_y"))
    per_line = today.unionByName(yesterday).groupBy(*BACKUP, ID, "line").agg(
        F.max("_d").alias("_d"), F.max("_y").alias("_y")
    )
    per_id = per_line.groupBy(*BACKUP, ID).agg(
        F.max("_d").alias("on_day"), F.max("_y").alias("on_prev"), F.min(F.col("_d") * F.col("_y")).alias("_all")
    )
    per_id = join_by_backup(per_id, day_pairs(src, days[0], days[-1]), "left_semi", by=ID)
    change = (
        F.when((F.col("on_day") == 1) & (F.col("on_prev") == 0), F.lit("insert"))
        .when((F.col("on_day") == 0) & (F.col("on_prev") == 1), F.lit("delete"))
        .when(F.col("_all") == 0, F.lit("update"))
    )
    return per_id.select(*BACKUP, ID, change.alias("change")).filter(F.col("change").isNotNull())


def field_names(src: BackupSource) -> DataFrame:
    """``names`` and ``prev_names`` per table and day: the fields of the day's header and of the day before.

    A day without a header takes the other day's. A name's second occurrence reads ``name#2``, and so on.
    """
    names = F.split("header", r"\|", -1)
    nth = F.transform(names, lambda n, i: F.struct(n.alias("n"), F.size(F.filter(F.slice(names, 1, i + 1), lambda x: x == n)).alias("i")))
    unique = F.transform(nth, lambda x: F.when(x["i"] == 1, x["n"]).otherwise(F.concat(x["n"], F.lit("#"), x["i"].cast("string"))))
    headers = header_lines(src.lines).groupBy(*BACKUP).agg(F.min("header").alias("header")).select(*BACKUP, unique.alias("names"))
    sides = headers.select(*BACKUP, "names", F.lit(None).cast("array<string>").alias("prev_names")).unionByName(
        headers.select(*TABLE, F.date_add("snapshot_date", 1).alias("snapshot_date"), F.lit(None).cast("array<string>").alias("names"),
                       F.col("names").alias("prev_names"))
    )
    both = sides.groupBy(*BACKUP).agg(F.max("names").alias("n"), F.max("prev_names").alias("p"))
    return both.select(*BACKUP, F.coalesce("n", "p").alias("names"), F.coalesce("p", "n").alias("prev_names"))


def changed_fields(src: BackupSource, first, last) -> DataFrame:
    """For every id updated from D-1 to D, the fields whose values differ: ``schema_name, table_name, snapshot_date,
    id, field, old_value, new_value``.

    Fields are matched by name, using each day's own header, so a layout change compares like with like; a value
    past the header is named by its place (``#7``). Where an id has several lines, a field's values are compared as
    sets, and the smallest value that only one day has is shown for that day; null means there is none. If only the
    combination of values changed between an id's lines, one row with a null ``field`` shows the records.
    """
    days = day_range(first, last)
    k = keyed_lines(src.lines).filter(F.col("snapshot_date").between(days[0], days[-1])).select(*BACKUP, ID, "line")
    updated = keyed_change_classes(src, first, last).filter("change = 'update'").select(*BACKUP, ID)
    versions = k.withColumn("today", F.lit(True)).unionByName(
        k.withColumns({"snapshot_date": F.date_add("snapshot_date", 1), "today": F.lit(False)})
    ).distinct()
    names = F.when(F.col("today"), F.col("names")).otherwise(F.col("prev_names"))
    named = F.transform(
        F.split("line", r"\|", -1),
        lambda v, i: F.struct(
            F.coalesce(F.get(names, i), F.concat(F.lit("#"), (i + 1).cast("string"))).alias("field"), v.alias("value")
        ),
    )
    record = F.array_join(F.transform(F.array_sort("named"), lambda x: F.concat(x["field"], F.lit("="), x["value"])), "|")
    whole = F.array(F.struct(F.lit(None).cast("string").alias("field"), record.alias("value")))
    values = (
        versions.join(updated, [*BACKUP, ID], "left_semi")
        .join(field_names(src), BACKUP, "left")
        .select(*BACKUP, ID, "today", named.alias("named"))
        .select(*BACKUP, ID, "today", F.inline(F.concat("named", whole)))
        .groupBy(*BACKUP, ID, "field", "value")
        .agg(F.bool_or("today").alias("new"), F.bool_or(~F.col("today")).alias("old"))
    )
    differing = (
        values.filter(F.col("new") != F.col("old"))
        .groupBy(*BACKUP, ID, "field")
        .agg(F.min(F.when(F.col("old"), F.col("value"))).alias("old_value"), F.min(F.when(F.col("new"), F.col("value"))).alias("new_value"))
    )
    fields = F.count("field").over(Window.partitionBy(*BACKUP, ID))
    return differing.withColumn("_fields", fields).filter("field is not null or _fields = 0").drop("_fields")


# --- current state ------------------------------------------------------------------------


def latest_per_id(lines: DataFrame, day: _dt.date) -> DataFrame:
    """One line per (table, id): the smallest by code points among ``lines``, dated ``day``."""
    return lines.groupBy(*TABLE, ID).agg(F.min("line").alias("line")).withColumn("updated_on", F.lit(day))
