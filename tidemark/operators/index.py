"""Fingerprint indexes of backups, and the old caret-packed hashed dumps.

An old hashed dump stores each backup line as ``<line>^<hash>`` in gzip text under
``<root>/<YYYYMMDD>H/<schema>/<table>/``, with an empty ``_SUCCESS`` when the dump
completed. Its hash algorithm was never recorded and cannot be reproduced, so old dumps
are read for inspection and migration only; diffs use indexes written by this library.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import dump_dir_day
from tidemark.functions.fingerprint import line_fingerprint
from tidemark.functions.packing import has_caret, pack, packed_hash, packed_record, packed_tail
from tidemark.sources.backups import BACKUP, SUCCESS_FILE, TABLE, backup_files, data_lines
from tidemark.sources.tables import BackupSource

DUMP = ["schema_name", "table_name", "dump_dir"]


def index_pack(src: BackupSource) -> DataFrame:
    """Each data line packed with its SHA-256 fingerprint as ``<line>^<fingerprint>``."""
    return data_lines(src.lines).select(
        "snapshot_date", *TABLE, pack(F.col("line"), line_fingerprint("line")).alias("packed")
    )


def unpack(packed_df: DataFrame, packed: str = "packed") -> DataFrame:
    """Inverse of packing: ``row`` (text before the last caret) and ``tail`` (text after it)."""
    return packed_df.withColumn("row", packed_record(packed)).withColumn("tail", packed_tail(packed))


def index_scan(index_lines: DataFrame) -> DataFrame:
    """Old dump lines as ``row`` and signed 64-bit ``hash``; unreadable lines are left out."""
    return (
        index_lines.select(
            dump_dir_day("dump_dir").alias("snapshot_date"),
            *TABLE,
            "file_name",
            packed_record("packed").alias("row"),
            packed_hash("packed").alias("hash"),
        )
        .filter(F.col("hash").isNotNull())
    )


def index_quarantine(index_lines: DataFrame) -> DataFrame:
    """Old dump lines that a delimiter-splitting CSV reader misreads, with the first reason."""
    row = packed_record("packed")
    reason = (
        F.when(~has_caret("packed"), F.lit("no caret"))
        .when(packed_hash("packed").isNull(), F.lit("bad hash"))
        .when(F.instr(row, "^") > 0, F.lit("caret in record"))
        .when(F.instr(row, '"') > 0, F.lit("quote in record"))
        .when(row == "", F.lit("empty record"))
    )
    return index_lines.select("dump_dir", *TABLE, "file_name", "packed", reason.alias("reason")).filter(F.col("reason").isNotNull())


def complete_dumps(files: DataFrame) -> DataFrame:
    """``schema_name, table_name, dump_dir`` of hashed dumps that have their ``_SUCCESS``."""
    return (
        files.filter(F.col("dump_dir").rlike("^[0-9]{8}H$") & (F.col("file_name") == SUCCESS_FILE))
        .select(*DUMP)
        .distinct()
    )


def dump_records(index_lines: DataFrame) -> DataFrame:
    """Old dump lines as records: text before the last caret (the whole line when it has none)."""
    return index_lines.withColumn("row", F.coalesce(packed_record("packed"), F.col("packed")))


def index_migrate(index_lines: DataFrame, files: DataFrame) -> DataFrame:
    """Records of complete old dumps, re-fingerprinted with SHA-256; old hashes are dropped."""
    migrated = dump_records(index_lines).join(complete_dumps(files), DUMP, "left_semi")
    return migrated.select(
        *TABLE, dump_dir_day("dump_dir").alias("snapshot_date"), "row", line_fingerprint("row").alias("fingerprint")
    )


def index_content_check(index_lines: DataFrame, src: BackupSource) -> DataFrame:
    """Per old dump: its records against its backup's non-empty lines, as bags.

    ``missing`` counts copies the dump lacks, ``extra`` copies it has in excess. One
    pre-aggregated shuffle of the union of both sides, keyed by value.
    """
    dumps = dump_records(index_lines).select(*TABLE, dump_dir_day("dump_dir").alias("snapshot_date"), "row")
    dump_keys = dumps.select(*BACKUP).distinct()
    # The dump dates are few (one per dumped day); as literals they prune the line scan.
    days = sorted(r[0] for r in dump_keys.select("snapshot_date").distinct().collect() if r[0] is not None)
    backup = (
        data_lines(src.lines)
        .filter(F.col("snapshot_date").isin(days))
        .filter(F.col("line") != "")
        .join(dump_keys, BACKUP, "left_semi")
        .select(*BACKUP, F.col("line").alias("row"))
    )
    both = dumps.select(*BACKUP, "row", F.lit(1).alias("_d"), F.lit(0).alias("_b")).unionByName(
        backup.select(*BACKUP, "row", F.lit(0).alias("_d"), F.lit(1).alias("_b"))
    )
    per_value = both.groupBy(*BACKUP, "row").agg(F.sum("_d").alias("d"), F.sum("_b").alias("b"))
    return per_value.groupBy(*BACKUP).agg(
        F.sum("d").cast("bigint").alias("dump_lines"),
        F.sum("b").cast("bigint").alias("backup_lines"),
        F.sum(F.greatest(F.col("b") - F.col("d"), F.lit(0))).cast("bigint").alias("missing"),
        F.sum(F.greatest(F.col("d") - F.col("b"), F.lit(0))).cast("bigint").alias("extra"),
    ).join(dump_keys, BACKUP, "right").select(
        *BACKUP,
        F.coalesce("dump_lines", F.lit(0)).cast("bigint").alias("dump_lines"),
        F.coalesce("backup_lines", F.lit(0)).cast("bigint").alias("backup_lines"),
        F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing"),
        F.coalesce("extra", F.lit(0)).cast("bigint").alias("extra"),
    )


def index_validity(files: DataFrame) -> DataFrame:
    """Verdict per old hashed dump: ``incomplete``, ``stale`` or ``foreign``.

    A dump is complete with a ``_SUCCESS``; it was built at that marker's time (else at
    its newest file); it is stale when a file of its backup changed after it was built.
    Complete, fresh dumps are still foreign: their hash algorithm is unrecorded.
    """
    dumps = (
        files.filter(F.col("dump_dir").rlike("^[0-9]{8}H$"))
        .groupBy(*DUMP)
        .agg(
            F.max(F.col("file_name") == SUCCESS_FILE).alias("complete"),
            F.max(F.when(F.col("file_name") == SUCCESS_FILE, F.col("modified_at"))).alias("_marker_at"),
            F.max("modified_at").alias("_newest"),
        )
        .withColumn("snapshot_date", dump_dir_day("dump_dir"))
        .withColumn("built_at", F.coalesce("_marker_at", "_newest"))
    )
    backups = backup_files(files).groupBy(*BACKUP).agg(F.max("modified_at").alias("_backup_newest"))
    joined = dumps.join(backups, BACKUP, "left")
    stale = F.coalesce(F.col("_backup_newest") > F.col("built_at"), F.lit(False))
    return joined.select(
        *BACKUP,
        "complete",
        stale.alias("stale"),
        "built_at",
        F.when(~F.col("complete"), F.lit("incomplete")).when(stale, F.lit("stale")).otherwise(F.lit("foreign")).alias(
            "verdict"
        ),
    )
