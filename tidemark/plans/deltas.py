"""Runnable queries over a backup source folder: reading backups, fingerprints and the
two-backup delta family. Each ``run_*`` function takes ``(spark, source_dir, ...)``, reads
the ``snapshot_lines`` / ``snapshot_files`` tables there and returns a lazy DataFrame.

The ``*_SQL`` constants state each result in plain SQL (DuckDB dialect, ``{prev}`` and
``{curr}`` as ISO dates) as an independent check of the Spark plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import diff, index
from tidemark.plans.sql import BACKUP_CTES
from tidemark.sources.tables import read_backup_tables


def run_snapshot_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    return diff.snapshot_scan(read_backup_tables(spark, source_dir))


SNAPSHOT_SCAN_SQL = "WITH" + BACKUP_CTES + "\nSELECT schema_name, table_name, snapshot_date, line FROM data"


def run_snapshot_select(spark: SparkSession, source_dir: str, table_ref: str, prev=None, curr=None) -> DataFrame:
    return diff.snapshot_select(read_backup_tables(spark, source_dir), table_ref, prev, curr)


SNAPSHOT_SELECT_SQL = (
    "WITH" + BACKUP_CTES + """
SELECT snapshot_date, line FROM data
WHERE schema_name = '{schema}' AND table_name = '{table}'
  AND snapshot_date IN (DATE '{prev}', DATE '{curr}')"""
)


def run_row_fingerprint(spark: SparkSession, source_dir: str) -> DataFrame:
    return diff.row_fingerprint(read_backup_tables(spark, source_dir))


ROW_FINGERPRINT_SQL = (
    "WITH" + BACKUP_CTES + "\nSELECT schema_name, table_name, snapshot_date, line, sha256(line) AS fingerprint FROM data"
)


def run_index_pack(spark: SparkSession, source_dir: str) -> DataFrame:
    return index.index_pack(read_backup_tables(spark, source_dir))


INDEX_PACK_SQL = (
    "WITH" + BACKUP_CTES
    + "\nSELECT snapshot_date, schema_name, table_name, line || '^' || sha256(line) AS packed FROM data"
)


def run_key_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    return diff.key_projection(read_backup_tables(spark, source_dir))


KEY_PROJECTION_SQL = (
    "WITH" + BACKUP_CTES + """
SELECT DISTINCT d.schema_name, d.table_name, d.snapshot_date, sha256(d.line) AS hash_diff
FROM data d JOIN backups USING (schema_name, table_name, snapshot_date)"""
)

#: Tables with backups on both dates, and the lines of ``curr`` absent from ``prev``.
_PAIR_CTES = """,
both_tables AS (
    SELECT schema_name, table_name FROM backups
    WHERE snapshot_date IN (DATE '{prev}', DATE '{curr}')
    GROUP BY schema_name, table_name
    HAVING count(DISTINCT snapshot_date) = CASE WHEN DATE '{prev}' = DATE '{curr}' THEN 1 ELSE 2 END
),
delta AS (
    SELECT d.schema_name, d.table_name, d.snapshot_date, d.line
    FROM data d JOIN both_tables USING (schema_name, table_name)
    WHERE d.snapshot_date = DATE '{curr}' AND NOT EXISTS (
        SELECT 1 FROM data p
        WHERE p.schema_name = d.schema_name AND p.table_name = d.table_name
          AND p.snapshot_date = DATE '{prev}' AND p.line = d.line)
)"""


def run_snapshot_diff(spark: SparkSession, source_dir: str, prev, curr) -> DataFrame:
    return diff.snapshot_diff(read_backup_tables(spark, source_dir), prev, curr)


SNAPSHOT_DIFF_SQL = "WITH" + BACKUP_CTES + _PAIR_CTES + "\nSELECT * FROM delta"


def run_removed_rows(spark: SparkSession, source_dir: str, prev, curr) -> DataFrame:
    return diff.removed_rows(read_backup_tables(spark, source_dir), prev, curr)


REMOVED_ROWS_SQL = (
    "WITH" + BACKUP_CTES + _PAIR_CTES.replace("{prev}", "{x}").replace("{curr}", "{prev}").replace("{x}", "{curr}")
    + "\nSELECT * FROM delta"
)


def run_snapshot_diff_hashed(spark: SparkSession, source_dir: str, prev, curr) -> DataFrame:
    return diff.snapshot_diff_hashed(read_backup_tables(spark, source_dir), prev, curr)


SNAPSHOT_DIFF_HASHED_SQL = "WITH" + BACKUP_CTES + _PAIR_CTES + "\nSELECT *, sha256(line) AS fingerprint FROM delta"


def run_new_fingerprints(spark: SparkSession, source_dir: str, prev, curr) -> DataFrame:
    return diff.new_fingerprints(read_backup_tables(spark, source_dir), prev, curr)


NEW_FINGERPRINTS_SQL = (
    "WITH" + BACKUP_CTES + _PAIR_CTES + "\nSELECT DISTINCT schema_name, table_name, sha256(line) AS fingerprint FROM delta"
)


def run_rows_for_fingerprints(spark: SparkSession, source_dir: str, prev, curr) -> DataFrame:
    src = read_backup_tables(spark, source_dir)
    return diff.rows_for_fingerprints(src, curr, diff.new_fingerprints(src, prev, curr))


ROWS_FOR_FINGERPRINTS_SQL = SNAPSHOT_DIFF_SQL


def run_delta_count(spark: SparkSession, source_dir: str, prev, curr) -> DataFrame:
    return diff.delta_count(read_backup_tables(spark, source_dir), prev, curr)


DELTA_COUNT_SQL = (
    "WITH" + BACKUP_CTES + _PAIR_CTES + """
SELECT b.schema_name, b.table_name,
       count(d.line)::BIGINT AS rows_written, count(DISTINCT d.line)::BIGINT AS distinct_new
FROM both_tables b LEFT JOIN delta d USING (schema_name, table_name)
GROUP BY b.schema_name, b.table_name"""
)
