"""What counts as a backup, its data lines and its header.

* A **backup** of table T on day D exists when the listing has any file in directory
  ``YYYYMMDD/schema/table/`` for D, even an empty one. A backup with files but no lines is
  an existing, empty backup; a day without files has no backup at all.
* Its **data lines** are the lines of files whose names start with neither ``_`` nor ``.``
  (``_HEADER_000`` holds the header; ``.…inprogress`` files are leftovers of a copy).
* Its **header** is the single line of ``_HEADER_000``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import strict_day
from tidemark.sources.tables import BackupSource

TABLE = ["schema_name", "table_name"]
BACKUP = ["schema_name", "table_name", "snapshot_date"]
HEADER_FILE = "_HEADER_000"
SUCCESS_FILE = "_SUCCESS"


def is_data_file(file_name: Column | str = "file_name") -> Column:
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return ~c.startswith("_") & ~c.startswith(".")


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines of data files only, as ``schema_name, table_name, snapshot_date, line``."""
    return lines.filter(is_data_file()).select(*BACKUP, "line")


def header_lines(lines: DataFrame) -> DataFrame:
    """One row per backup header: ``schema_name, table_name, snapshot_date, header``."""
    return lines.filter(F.col("file_name") == HEADER_FILE).select(*BACKUP, F.col("line").alias("header"))


def header_files(src: BackupSource) -> DataFrame:
    """One row per backup with a header file: ``schema_name, table_name, snapshot_date, content`` (all its bytes)."""
    if src.headers is not None:
        return src.headers.select(*BACKUP, "content")
    return header_lines(src.lines).select(*BACKUP, F.encode(F.concat("header", F.lit("\n")), "UTF-8").alias("content"))


def backup_files(files: DataFrame) -> DataFrame:
    """Listing rows of backup directories (eight-digit ``dump_dir``) with their date."""
    return files.filter(F.col("dump_dir").rlike("^[0-9]{8}$")).withColumn(
        "snapshot_date", strict_day("dump_dir")
    )


def catalog(files: DataFrame) -> DataFrame:
    """One row per existing backup with its file statistics.

    Columns: ``schema_name, table_name, snapshot_date, files, data_files, data_bytes,
    has_header, last_modified``. The listing is metadata (one row per file), so this is a
    small aggregate even for a very large archive.
    """
    return (
        backup_files(files)
        .groupBy(*BACKUP)
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.count_if(is_data_file()).alias("data_files"),
            F.coalesce(F.sum(F.when(is_data_file(), F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("data_bytes"),
            F.max(F.col("file_name") == HEADER_FILE).alias("has_header"),
            F.max("modified_at").alias("last_modified"),
        )
    )


def existing_backups(files: DataFrame, days: list | None = None) -> DataFrame:
    """``schema_name, table_name, snapshot_date`` of every existing backup (on ``days`` only,
    when given: the directory names are then matched as literals, which the listing scan
    can apply as a pushed-down filter)."""
    if days is not None:
        files = files.filter(F.col("dump_dir").isin([d.strftime("%Y%m%d") for d in days]))
    return backup_files(files).select(*BACKUP).distinct()
