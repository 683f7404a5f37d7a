"""Backups as DataFrames.

Every operator in this library works on a :class:`BackupSource`: DataFrames that
describe an input root of daily table backups.

``lines``
    One row per line of a backup file: ``snapshot_date DATE, schema_name, table_name,
    file_name, line STRING``. Header (``_HEADER_000``) and hidden (``.*``) files may be
    present; operators filter them with :func:`tidemark.sources.backups.data_lines`.
``headers``
    The header files' whole content, ``snapshot_date, schema_name, table_name, content BINARY``, where
    the source has it. Without it the header line and a line feed stand for the file.
``files``
    One row per file of the root: ``file_path, dump_dir, schema_name, table_name,
    file_name, size_bytes, modified_at``. ``dump_dir`` is ``YYYYMMDD`` for a backup and
    ``YYYYMMDDH`` for a hashed dump of it. Empty files are listed, so a backup with files
    but no lines still exists.

:func:`read_backup_tables` reads both from Parquet tables named ``snapshot_lines`` and
``snapshot_files``; :mod:`tidemark.sources.text` builds the same pair from text files.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BackupSource:
    lines: DataFrame
    files: DataFrame
    headers: DataFrame | None = None
    #: Where the backups come from, so that later jobs find the indexes that earlier ones built of them.
    root: str | None = None

    def on_days(self, days: Iterable[_dt.date]) -> BackupSource:
        """The source limited to ``days`` by literal filters that reach the Parquet scans."""
        wanted = sorted(set(days))
        return replace(
            self,
            lines=self.lines.filter(F.col("snapshot_date").isin(wanted)),
            files=self.files.filter(F.col("dump_dir").isin([d.strftime("%Y%m%d") for d in wanted])),
        )


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def read_backup_tables(spark: SparkSession, root: str) -> BackupSource:
    """Backups described by the ``snapshot_lines`` and ``snapshot_files`` tables under ``root``."""
    return BackupSource(
        lines=read_table(spark, root, "snapshot_lines"),
        files=read_table(spark, root, "snapshot_files"),
        root=root,
    )
