"""An archive that takes the place of full daily backups: one base and then only what changed.

Layout under the archive's root::

    changes/run_id=R/snapshot_date=D/part-*.parquet    schema_name, table_name, line, change
    backups/part-*.parquet                             schema_name, table_name, snapshot_date, run_id

``change`` is the signed number of copies that a table's backup has gained or lost of a line since the backup before it;
a table's first backup is its base, gained whole. Adding up the changes up to a day gives that day's backup. A backup is
part of the archive once it is listed in ``backups``, which is written last; what an interrupted run leaves is never read.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import parse_day
from tidemark.operators.bag import count_copies, join_by_backup
from tidemark.plans.sql import BACKUP_CTES
from tidemark.session import run_folder
from tidemark.sources import hadoop
from tidemark.sources.backups import BACKUP, TABLE, data_lines, existing_backups
from tidemark.sources.tables import BackupSource, read_backup_tables


class ArchiveOrderError(ValueError):
    """A backup is older than one of its table that is archived already."""


class BackupArchive:
    CHANGES = "run_id string, snapshot_date date, schema_name string, table_name string, line string, change bigint"
    BACKUPS = "schema_name string, table_name string, snapshot_date date, run_id string"

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def backups(self) -> DataFrame:
        """The archived backups, each with the run that stored it."""
        if not hadoop.exists(self.spark, f"{self.root}/backups"):
            return self.spark.createDataFrame([], self.BACKUPS)
        return self.spark.read.schema(self.BACKUPS).parquet(f"{self.root}/backups")

    def _changes(self) -> DataFrame:
        runs = [r["run_id"] for r in self.backups().select("run_id").distinct().collect()]  # one for each run, not each backup
        if not runs:
            return self.spark.createDataFrame([], self.CHANGES)
        folder = f"{self.root}/changes"
        return self.spark.read.schema(self.CHANGES).option("basePath", folder).parquet(*(f"{folder}/run_id={r}" for r in runs))

    def restore(self, day: str | _dt.date) -> DataFrame:
        """The backups of ``day``: ``schema_name, table_name, snapshot_date, line, copies``, from the archive alone.

        An empty backup has no rows; a table without a backup on that day isn't filled from another.
        """
        day = parse_day(day, "restored day")
        there = self.backups().filter(F.col("snapshot_date") == F.lit(day)).select(*TABLE)
        state = self._changes().filter(F.col("snapshot_date") <= F.lit(day)).groupBy(*TABLE, "line").agg(F.sum("change").alias("copies"))
        return state.filter("copies > 0").join(there, TABLE, "left_semi").select(*TABLE, F.lit(day).alias("snapshot_date"), "line", "copies")

    def add(self, src: BackupSource) -> DataFrame:
        """Archive all backups of ``src`` that aren't in the archive, and return them. Archived ones stay as they are.

        Each table's backups have to come in order of their days; an earlier one than archived raises before anything
        is written.
        """
        done = self.backups().select(*BACKUP)
        last = done.groupBy(*TABLE).agg(F.max("snapshot_date").alias("snapshot_date"))
        new = existing_backups(src.files).join(done, BACKUP, "left_anti")
        late = new.join(last.withColumnRenamed("snapshot_date", "_last"), TABLE).filter(F.col("snapshot_date") < F.col("_last"))
        if rows := late.take(1):
            raise ArchiveOrderError("{schema_name}.{table_name} of {snapshot_date} comes after that of {_last}".format(**rows[0].asDict()))
        run_id = uuid.uuid4().hex
        new.withColumn("run_id", F.lit(run_id)).write.parquet(f"{self.root}/runs/{run_id}")  # frozen, as files may go on landing
        new = self.spark.read.schema(self.BACKUPS).parquet(f"{self.root}/runs/{run_id}")
        if new.isEmpty():
            return new

        # A backup's lines come on its day and go again on the day of the table's next backup; what stays cancels out.
        days = new.select(*BACKUP, F.lit(True).alias("_new")).unionByName(
            last.join(new.select(*TABLE).distinct(), TABLE, "left_semi").withColumn("_new", F.lit(False))
        )
        days = days.withColumn("_next", F.lead("snapshot_date").over(Window.partitionBy(*TABLE).orderBy("snapshot_date")))
        counts = count_copies(join_by_backup(data_lines(src.lines), new.select(*BACKUP), "left_semi"), [*BACKUP, "line"])
        if not done.isEmpty():
            stored = self._changes().groupBy(*TABLE, "line").agg(F.sum("change").alias("copies")).filter("copies > 0")
            counts = counts.unionByName(stored.join(last, TABLE).select(*BACKUP, "line", "copies"))
        moves = join_by_backup(counts, days).select(*TABLE, "line", F.explode(F.array(
            F.struct(F.when(F.col("_new"), F.col("snapshot_date")).alias("snapshot_date"), F.col("copies").alias("change")),
            F.struct(F.col("_next").alias("snapshot_date"), (-F.col("copies")).alias("change")),
        )).alias("m")).select(*TABLE, "line", "m.*").filter("snapshot_date IS NOT NULL")
        changes = moves.groupBy(*BACKUP, "line").agg(F.sum("change").alias("change")).filter("change != 0")
        changes.hint("rebalance", "snapshot_date").write.partitionBy("snapshot_date").parquet(f"{self.root}/changes/run_id={run_id}")
        new.coalesce(1).write.mode("append").parquet(f"{self.root}/backups")
        return new


def run_backup_archive(spark: SparkSession, source_dir: str, day) -> DataFrame:
    """Archive every backup, then restore those of ``day``."""
    archive = BackupArchive(spark, f"{run_folder(spark, 'backup-archive')}/archive")
    archive.add(read_backup_tables(spark, source_dir))
    return archive.restore(day)


BACKUP_ARCHIVE_SQL = "WITH" + BACKUP_CTES + """
SELECT schema_name, table_name, snapshot_date, line, count(*)::BIGINT AS copies
FROM data JOIN backups USING (schema_name, table_name, snapshot_date)
WHERE snapshot_date = DATE '{day}' GROUP BY ALL"""
