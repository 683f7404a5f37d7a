"""Jobs that maintain stored tables from daily deltas: a delta history partitioned by date,
and the current state of each keyed tenant table. Both are safe to rerun for a day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import day_label, day_range, parse_day
from tidemark.operators import diff, keyed
from tidemark.operators.history import daily_new_counts
from tidemark.plans.sql import BACKUP_CTES, DAILY_DELTA_CTE, DAY_PAIRS_CTE
from tidemark.session import run_folder
from tidemark.sources.backups import TABLE, existing_backups
from tidemark.sources.tables import BackupSource, read_backup_tables

# --- delta history ---------------------------------------------------------------------------


def history_partition(history_root: str, day: _dt.date) -> str:
    return f"{history_root.rstrip('/')}/snapshot_date={day.isoformat()}"


def load_history_day(src: BackupSource, day, history_root: str) -> None:
    """Write the daily delta of ``day`` (against the day before) as partition ``day`` of the
    history table, replacing that partition only; an empty delta leaves it empty."""
    d = parse_day(day, "day")
    delta = diff.snapshot_diff(src, d - _dt.timedelta(days=1), d).drop("snapshot_date")
    delta.write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        history_partition(history_root, d)
    )


def read_history(spark: SparkSession, history_root: str) -> DataFrame:
    return spark.read.parquet(history_root).select(*TABLE, "snapshot_date", "line")


def delta_history_append(spark: SparkSession, src: BackupSource, days: list, history_root: str) -> DataFrame:
    """Load each of ``days`` in order into the history table and return the whole table."""
    for day in days:
        load_history_day(src, day, history_root)
    return read_history(spark, history_root)


def run_delta_history_append(spark: SparkSession, source_dir: str, first, last, reload_day=None) -> DataFrame:
    days = day_range(first, last)[1:]
    if reload_day is not None:
        days.append(parse_day(reload_day, "reload day"))
    root = f"{run_folder(spark, 'delta-history')}/history"
    return delta_history_append(spark, read_backup_tables(spark, source_dir), days, root)


DELTA_HISTORY_APPEND_SQL = "WITH" + BACKUP_CTES + "," + DAY_PAIRS_CTE + "," + DAILY_DELTA_CTE + "\nSELECT * FROM daily_delta"


# --- keyed change classes and fields --------------------------------------------------------


def run_keyed_change_classes(spark: SparkSession, source_dir: str, first, last) -> DataFrame:
    return keyed.keyed_change_classes(read_backup_tables(spark, source_dir), first, last)


KEYED_CHANGE_CLASSES_SQL = (
    "WITH" + BACKUP_CTES + "," + DAY_PAIRS_CTE + """,
k AS (
    SELECT DISTINCT schema_name, table_name, snapshot_date, split_part(line, '|', 1) AS id, line FROM data
    WHERE starts_with(schema_name, 'tenant_') AND contains(line, '|')
),
ids AS (
    SELECT DISTINCT dp.schema_name, dp.table_name, dp.snapshot_date, k.id
    FROM day_pairs dp JOIN k ON k.schema_name = dp.schema_name AND k.table_name = dp.table_name
     AND k.snapshot_date IN (dp.snapshot_date, dp.snapshot_date - 1)
),
f AS (
    SELECT i.*,
        EXISTS (SELECT 1 FROM k WHERE k.schema_name = i.schema_name AND k.table_name = i.table_name
                AND k.snapshot_date = i.snapshot_date AND k.id = i.id) AS on_day,
        EXISTS (SELECT 1 FROM k WHERE k.schema_name = i.schema_name AND k.table_name = i.table_name
                AND k.snapshot_date = i.snapshot_date - 1 AND k.id = i.id) AS on_prev,
        EXISTS (SELECT 1 FROM k a WHERE a.schema_name = i.schema_name AND a.table_name = i.table_name
                AND a.snapshot_date = i.snapshot_date AND a.id = i.id AND NOT EXISTS (
                    SELECT 1 FROM k b WHERE b.schema_name = a.schema_name AND b.table_name = a.table_name
                    AND b.snapshot_date = a.snapshot_date - 1 AND b.line = a.line))
        OR EXISTS (SELECT 1 FROM k a WHERE a.schema_name = i.schema_name AND a.table_name = i.table_name
                AND a.snapshot_date = i.snapshot_date - 1 AND a.id = i.id AND NOT EXISTS (
                    SELECT 1 FROM k b WHERE b.schema_name = a.schema_name AND b.table_name = a.table_name
                    AND b.snapshot_date = a.snapshot_date + 1 AND b.line = a.line)) AS differs
    FROM ids i
)
SELECT schema_name, table_name, snapshot_date, id,
       CASE WHEN on_day AND NOT on_prev THEN 'insert' WHEN on_prev AND NOT on_day THEN 'delete' ELSE 'update' END
           AS change
FROM f WHERE NOT (on_day AND on_prev) OR differs"""
)


def run_changed_fields(spark: SparkSession, source_dir: str, first, last) -> DataFrame:
    return keyed.changed_fields(read_backup_tables(spark, source_dir), first, last)


# --- current state ---------------------------------------------------------------------------

#: Stored daily delta counts (``snapshot_date`` is the partition folder).
DELTA_COUNTS_SCHEMA = "schema_name string, table_name string, line string, copies bigint, snapshot_date date"


def current_state_merge(
    spark: SparkSession, src: BackupSource, first, last, state_root: str
) -> DataFrame:
    """Keep a current copy of each tenant table keyed by id, merged day by day.

    The stored table has a base (each id's line on the first day) and one folder of
    upserts per later day: that day's delta lines, the smallest line per id. Loading a day
    writes only its own folder (replaced when the day is loaded again), so a day costs in
    proportion to its delta, not to the whole state. The current state is each (table, id)'s
    row from the latest day that set it, read across base and upserts.
    """
    days = day_range(first, last)
    start = keyed.keyed_lines(src.lines).filter(F.col("snapshot_date") == F.lit(days[0]))
    keyed.latest_per_id(start, days[0]).write.mode("overwrite").parquet(f"{state_root}/base")
    deltas_path = f"{state_root}/daily_deltas"
    counts = daily_new_counts(src, days[0], days[-1]).filter(F.col("schema_name").startswith(keyed.TENANT_PREFIX))
    counts.write.mode("overwrite").partitionBy("snapshot_date").parquet(deltas_path)
    for day in days[1:]:
        load_state_day(spark, deltas_path, day, state_root)
    return read_current_state(spark, state_root, days[1:])


def load_state_day(spark: SparkSession, deltas_path: str, day: _dt.date, state_root: str) -> None:
    """Write the upserts of ``day`` (smallest delta line per id) as that day's folder."""
    part = spark.read.schema(DELTA_COUNTS_SCHEMA).parquet(deltas_path).filter(F.col("snapshot_date") == F.lit(day))
    lines = part.filter(F.instr("line", "|") > 0).withColumn(keyed.ID, F.substring_index("line", "|", 1))
    keyed.latest_per_id(lines, day).write.mode("overwrite").parquet(f"{state_root}/upserts/day={day_label(day)}")


def read_current_state(spark: SparkSession, state_root: str, days: list[_dt.date]) -> DataFrame:
    """Each (table, id)'s latest line across the base and the given days' upserts."""
    schema = "schema_name string, table_name string, id string, line string, updated_on date"
    rows = spark.read.schema(schema).parquet(f"{state_root}/base")
    if days:
        rows = rows.unionByName(
            spark.read.schema(schema).parquet(*[f"{state_root}/upserts/day={day_label(d)}" for d in days])
        )
    w = Window.partitionBy(*TABLE, keyed.ID).orderBy(F.col("updated_on").desc())
    return (
        rows.withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") == 1)
        .select(*TABLE, keyed.ID, "line", "updated_on")
    )


def run_current_state_merge(spark: SparkSession, source_dir: str, first, last) -> DataFrame:
    root = f"{run_folder(spark, 'current-state')}"
    return current_state_merge(spark, read_backup_tables(spark, source_dir), first, last, root)


CURRENT_STATE_MERGE_SQL = (
    "WITH" + BACKUP_CTES + "," + DAY_PAIRS_CTE + "," + DAILY_DELTA_CTE + """,
keyed_delta AS (
    SELECT schema_name, table_name, snapshot_date, split_part(line, '|', 1) AS id, min(line) AS line
    FROM daily_delta WHERE starts_with(schema_name, 'tenant_') AND contains(line, '|') GROUP BY ALL
),
start AS (
    SELECT schema_name, table_name, DATE '{first}' AS snapshot_date, split_part(line, '|', 1) AS id, min(line) AS line
    FROM data WHERE snapshot_date = DATE '{first}' AND starts_with(schema_name, 'tenant_') AND contains(line, '|')
    GROUP BY ALL
),
allv AS (SELECT * FROM start UNION ALL SELECT * FROM keyed_delta)
SELECT schema_name, table_name, id, arg_max(line, snapshot_date) AS line, max(snapshot_date) AS updated_on
FROM allv GROUP BY schema_name, table_name, id"""
)


# --- reconciliation --------------------------------------------------------------------------


def reconcile_replica(spark: SparkSession, src: BackupSource, replica: DataFrame, day, work_root: str) -> DataFrame:
    """Compare a kept replica (``schema_name, table_name, id, line``) with the backups of ``day``, and repair it.

    One row per table and id where they disagree: ``action`` is 'delete' (only the replica has the id), 'add' (only the
    backup has it) or 'repair' (the lines differ), with ``replica_line`` and ``source_line``. Of several lines of an id
    in the backup the smallest counts. A table without a backup on that day has nothing to compare with.

    The repaired replica is stored under ``<work_root>/corrected``; tables without a backup stay as they were.
    """
    day = parse_day(day, "day of the backup")
    source = keyed.keyed_lines(src.lines).filter(F.col("snapshot_date") == F.lit(day)).groupBy(*TABLE, keyed.ID).agg(F.min("line").alias("source_line"))
    backups = existing_backups(src.files, [day]).select(*TABLE, F.lit(True).alias("_backup"))
    both = replica.select(*TABLE, keyed.ID, F.col("line").alias("replica_line")).join(source, [*TABLE, keyed.ID], "full_outer")
    both.join(backups, TABLE, "left").write.parquet(f"{work_root}/compared")
    compared = spark.read.parquet(f"{work_root}/compared")
    right = F.when(F.col("_backup"), F.col("source_line")).otherwise(F.col("replica_line"))
    compared.select(*TABLE, keyed.ID, right.alias("line")).filter("line IS NOT NULL").write.parquet(f"{work_root}/corrected")
    action = F.when(F.col("source_line").isNull(), "delete").when(F.col("replica_line").isNull(), "add").otherwise("repair")
    return compared.filter(F.col("_backup") & ~F.col("replica_line").eqNullSafe(F.col("source_line"))).select(
        *TABLE, keyed.ID, action.alias("action"), "replica_line", "source_line"
    )


def run_replica_reconcile(spark: SparkSession, source_dir: str, first, last) -> DataFrame:
    """Keep a replica from the daily deltas, then reconcile it with the last day's backups."""
    work, src = run_folder(spark, "replica"), read_backup_tables(spark, source_dir)
    return reconcile_replica(spark, src, current_state_merge(spark, src, first, last, f"{work}/state"), last, work)


REPLICA_RECONCILE_SQL = "WITH" + BACKUP_CTES + ", replica AS (" + CURRENT_STATE_MERGE_SQL + """),
there AS (SELECT schema_name, table_name FROM backups WHERE snapshot_date = DATE '{last}'),
source AS (
    SELECT schema_name, table_name, split_part(line, '|', 1) AS id, min(line) AS line FROM data
    WHERE snapshot_date = DATE '{last}' AND starts_with(schema_name, 'tenant_') AND contains(line, '|') GROUP BY ALL
)
SELECT schema_name, table_name, id,
       CASE WHEN s.line IS NULL THEN 'delete' WHEN r.line IS NULL THEN 'add' ELSE 'repair' END AS action,
       r.line AS replica_line, s.line AS source_line
FROM replica r FULL JOIN source s USING (schema_name, table_name, id) JOIN there USING (schema_name, table_name)
WHERE r.line IS DISTINCT FROM s.line"""
