"""A store of fingerprint indexes, one per backup, that later runs can trust or rebuild.

Layout under the store root::

    days/run_id=R/snapshot_date=D/part-*.parquet
    days-manifest/part-*.parquet

An index holds each **distinct** line of a backup once, with its SHA-256 ``fingerprint``
and its number of ``copies``; repeats are restored on read. Compared with one row per
line this is smaller (heavily repeated lines collapse) and makes every later join see
each key once, so a hot line cannot skew it.

The backups of one day share files, so that the number of files follows the size of the
backups and not how many there are. The stored fingerprint begins with the table's name
(``schema/table/fingerprint``) and orders the file: finding out which fingerprints a backup
has takes this one column, and the lines of other tables are skipped.

The manifest is the commit record: one row per build of a backup with the algorithm, a
digest of the backup's file listing (name, size, modification time), the newest file
time, the line counts and the ``run_id`` of the build. An index is trusted only when its
latest manifest row uses the current algorithm, matches the current listing and is newer
than every file of the backup. Run and day name the folder with the data, so a reader opens
just the folders that the manifest names, and a build opens just its own. Leftovers of an
interrupted or superseded build are never read. The store is append-only: a rebuild adds a
new build beside the old one and commits it in the manifest; no index file is ever
overwritten or removed.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.fingerprint import LINE_ALGORITHM, line_fingerprint
from tidemark.operators.bag import count_copies, join_by_backup
from tidemark.sources import hadoop
from tidemark.sources.backups import BACKUP, TABLE, backup_files, data_lines
from tidemark.sources.tables import BackupSource

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("schema_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("algorithm", T.StringType()),
        T.StructField("listing_digest", T.StringType()),
        T.StructField("newest_file", T.TimestampNTZType()),
        T.StructField("line_count", T.LongType()),
        T.StructField("distinct_lines", T.LongType()),
        T.StructField("built_at", T.TimestampNTZType()),
        T.StructField("run_id", T.StringType()),
    ]
)


KEY_DDL = "schema_name string, table_name string, snapshot_date date"
INDEX_SCHEMA = f"{KEY_DDL}, fingerprint string, line string, copies bigint"
#: Stored index rows; run and day are the partition folders, and the fingerprint begins with the table's name.
STORED_SCHEMA = "fingerprint string, line string, copies bigint, run_id string, snapshot_date date"
STORED_KEYS = ["run_id", *BACKUP]

#: Stored bytes of backups for each index file; they may be compressed text.
FILE_BYTES = 16 << 20
#: Distinct lines of backups compared by one task.
LINES_PER_TASK = 250_000
#: Up to so many tables are looked up by name in the files, so that the row groups of others aren't read.
FEW_TABLES = 16


def named_fingerprint() -> Column:
    """The stored form of a fingerprint. Names of folders hold no slash."""
    return F.concat_ws("/", "schema_name", "table_name", "fingerprint")


def by_table(stored: DataFrame) -> DataFrame:
    """Stored rows with ``schema_name``, ``table_name`` and the plain ``fingerprint``."""
    part = {name: F.split_part("fingerprint", F.lit("/"), F.lit(i)) for i, name in enumerate(("schema_name", "table_name", "fingerprint"), 1)}
    return stored.withColumns(part)


def listing_digests(files: DataFrame) -> DataFrame:
    """Per existing backup: an order-independent digest of its file listing, its newest
    file time and its ``size`` in bytes. Two independent 64-bit hashes folded with XOR plus the file count, so no
    listing is ever collected into one row."""
    f = backup_files(files)
    entry = [F.col("file_name"), F.col("size_bytes"), F.col("modified_at")]
    return f.groupBy(*BACKUP).agg(
        F.concat_ws(
            ":",
            F.count(F.lit(1)).cast("string"),
            F.bit_xor(F.xxhash64(*entry)).cast("string"),
            F.bit_xor(F.xxhash64(F.lit("listing"), *entry)).cast("string"),
        ).alias("listing_digest"),
        F.max("modified_at").alias("newest_file"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("size"),
    )


class IndexStore:
    """Fingerprint indexes of backups under ``root`` (any Hadoop filesystem path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.data_path = f"{self.root}/days"
        self.manifest_path = f"{self.root}/days-manifest"

    # -- reading --------------------------------------------------------------------------

    def manifest(self, days: list[_dt.date] | None = None) -> DataFrame:
        """Latest manifest row per backup, on ``days`` only when given (empty when nothing was built yet)."""
        if not hadoop.exists(self.spark, self.manifest_path):
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)
        m = self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)
        if days is not None:
            m = m.filter(F.col("snapshot_date").isin(sorted(set(days))))
        w = Window.partitionBy(*BACKUP).orderBy(F.col("built_at").desc(), F.col("run_id").desc())
        return m.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")

    def _valid(self, current: DataFrame, days: list[_dt.date] | None) -> DataFrame:
        m = self.manifest(days)
        return m.join(
            current.select(*BACKUP, F.col("listing_digest").alias("_d"), F.col("newest_file").alias("_n")), BACKUP
        ).filter(
            (F.col("algorithm") == LINE_ALGORITHM)
            & (F.col("listing_digest") == F.col("_d"))
            & (F.col("newest_file") == F.col("_n"))
            & (F.col("built_at") > F.col("_n"))
        ).drop("_d", "_n")

    def read(self, backups: DataFrame | None = None) -> DataFrame:
        """Index rows ``schema_name, table_name, snapshot_date, fingerprint, line, copies``
        of the latest build of each backup (only of ``backups`` when given).

        The manifest names the folders to open: those of the runs and days that hold a requested backup.
        """
        entries = self.manifest().filter(F.col("distinct_lines") > 0)
        if backups is not None:
            entries = entries.join(backups.select(*BACKUP).distinct(), BACKUP, "left_semi")
        wanted = entries.select(*STORED_KEYS).collect()  # one small row for each backup
        if not wanted:
            return self.spark.createDataFrame([], INDEX_SCHEMA)
        folders = sorted({f"{self.data_path}/run_id={r['run_id']}/snapshot_date={r['snapshot_date'].isoformat()}" for r in wanted})
        data = self.spark.read.schema(STORED_SCHEMA).option("basePath", self.data_path).parquet(*folders)
        tables = sorted({f"{r['schema_name']}/{r['table_name']}/" for r in wanted})
        if len(tables) <= FEW_TABLES:
            data = data.filter(reduce(Column.__or__, [F.col("fingerprint").startswith(t) for t in tables]))
        builds = self.spark.createDataFrame(wanted, f"run_id string, {KEY_DDL}")
        return by_table(data).join(F.broadcast(builds), STORED_KEYS, "left_semi").select(*BACKUP, "fingerprint", "line", "copies")

    def comparison_tasks(self, backups: DataFrame) -> int:
        """Number of tasks to compare ``backups`` with: it grows with their lines, at least one for each core."""
        wanted = self.manifest().join(backups.select(*BACKUP).distinct(), BACKUP, "left_semi")
        lines = wanted.agg(F.sum("distinct_lines")).first()[0] or 0
        return max(self.spark.sparkContext.defaultParallelism, -(-lines // LINES_PER_TASK))

    # -- building -------------------------------------------------------------------------

    def ensure(
        self, src: BackupSource, backups: DataFrame | None = None, days: list[_dt.date] | None = None
    ) -> DataFrame:
        """Make sure every requested backup (default: all existing ones) has a valid index.

        ``days``, when given, lists every date among ``backups``: it becomes a literal filter
        on the listing and the line scan, so only those days' row groups are read. Returns
        one row per backup: ``schema_name, table_name, snapshot_date, line_count,
        distinct_lines, action`` with action ``reused`` or ``built``. All backups that need
        an index are built by one Spark job.
        """
        if days is not None:
            src = src.on_days(days)
        current = listing_digests(src.files)
        if backups is not None:
            current = current.join(backups.select(*BACKUP).distinct(), BACKUP, "left_semi")
        valid = self._valid(current, days).join(current, BACKUP, "left_semi")
        run_id = uuid.uuid4().hex
        # The backups to build are frozen in a small table of their own, so the listing they
        # were judged against is exactly the one recorded in the manifest.
        need_path = f"{self.root}/builds/{run_id}"
        current.join(valid, BACKUP, "left_anti").write.parquet(need_path)
        need = self.spark.read.schema(f"{KEY_DDL}, listing_digest string, newest_file timestamp_ntz, size bigint").parquet(need_path)
        built = None if need.isEmpty() else self._build(src, need, run_id)
        reused = valid.select(*BACKUP, "line_count", "distinct_lines", F.lit("reused").alias("action"))
        if built is None:
            return reused
        return reused.unionByName(
            built.select(*BACKUP, "line_count", "distinct_lines", F.lit("built").alias("action"))
        )

    def _build(self, src: BackupSource, need: DataFrame, run_id: str) -> DataFrame:
        lines = join_by_backup(data_lines(src.lines), need.select(*BACKUP), "left_semi")
        return self.add(count_copies(lines, [*BACKUP, "line"]), need, run_id)

    def add(self, index: DataFrame, backups: DataFrame, run_id: str) -> DataFrame:
        """Store index rows (:data:`INDEX_SCHEMA`) as one build of ``backups`` and return their manifest rows.

        Rows without a ``fingerprint`` get it where they are written: it is longer than most lines, and isn't shuffled.
        ``backups`` has one row per backup, empty ones too, with its ``listing_digest``, ``newest_file`` and ``size``.
        """
        spark = self.spark
        built_at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None).isoformat(sep=" ")
        # Each day has files by its size. A small backup lies in one of them, a large one is dealt into several parts.
        # Twice as many tasks as files, so that seldom one task gets several.
        of_day = F.sum("size").over(Window.partitionBy("snapshot_date"))
        dealt = backups.select(
            *BACKUP, (F.floor(F.col("size") / FILE_BYTES) + 1).alias("_parts"), (F.floor(of_day / FILE_BYTES) + 1).alias("_files")
        )
        files = dealt.groupBy("snapshot_date").agg(F.max("_files").alias("_files")).agg(F.sum("_files")).first()[0] or 0
        part = F.pmod(F.xxhash64("line"), F.coalesce("_parts", F.lit(1)))
        file = F.pmod(F.xxhash64(*TABLE, part), F.coalesce("_files", F.lit(1)))
        rows = index if "fingerprint" in index.columns else index.withColumn("fingerprint", F.lit(None).cast("string"))
        (
            rows.join(F.broadcast(dealt), BACKUP, "left")
            .repartition(max(spark.sparkContext.defaultParallelism, 2 * files), "snapshot_date", file)
            .withColumn("fingerprint", F.coalesce("fingerprint", line_fingerprint("line")))
            .select("snapshot_date", named_fingerprint().alias("fingerprint"), "line", "copies")
            .sortWithinPartitions("snapshot_date", "fingerprint")
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
            .partitionBy("snapshot_date")
            .parquet(f"{self.data_path}/run_id={run_id}")
        )
        written = (
            by_table(spark.read.schema("fingerprint string, copies bigint, snapshot_date date").parquet(f"{self.data_path}/run_id={run_id}"))
            .groupBy(*BACKUP)
            .agg(F.sum("copies").alias("line_count"), F.count(F.lit(1)).alias("distinct_lines"))
        )
        entries = backups.join(written, BACKUP, "left").select(
            *BACKUP,
            F.lit(LINE_ALGORITHM).alias("algorithm"),
            "listing_digest",
            "newest_file",
            F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
            F.coalesce("distinct_lines", F.lit(0)).cast("long").alias("distinct_lines"),
            F.lit(built_at).cast("timestamp_ntz").alias("built_at"),
            F.lit(run_id).alias("run_id"),
        )
        # The manifest rows are the commit point: written only after all index data landed.
        entries.coalesce(1).write.mode("append").parquet(self.manifest_path)
        return spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path).filter(F.col("run_id") == run_id)
