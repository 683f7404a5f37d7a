"""Building blocks of the result SQL kept beside each query.

Each query module carries a plain SQL statement that states, independently of the Spark
plan, what the query returns. The statements run on DuckDB over the source tables
registered as views under their own names and use ``{name}`` fields for parameters.
"""

#: CTEs shared by the statements: existing backups, data lines and headers.
BACKUP_CTES = """
backups AS (
    SELECT DISTINCT schema_name, table_name, try_strptime(dump_dir, '%Y%m%d')::DATE AS snapshot_date
    FROM snapshot_files WHERE regexp_full_match(dump_dir, '[0-9]{{8}}')
),
data AS (
    SELECT schema_name, table_name, snapshot_date, line FROM snapshot_lines
    WHERE NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')
),
headers AS (
    SELECT schema_name, table_name, snapshot_date, line AS header FROM snapshot_lines
    WHERE file_name = '_HEADER_000'
)"""

#: Consecutive-day pairs (D, D-1) where both backups exist.
DAY_PAIRS_CTE = """
day_pairs AS (
    SELECT c.schema_name, c.table_name, c.snapshot_date
    FROM backups c JOIN backups p
      ON p.schema_name = c.schema_name AND p.table_name = c.table_name
     AND p.snapshot_date = c.snapshot_date - 1
    WHERE c.snapshot_date BETWEEN DATE '{first}' + 1 AND DATE '{last}'
)"""

#: Lines of D absent from D-1, for every day pair.
DAILY_DELTA_CTE = """
daily_delta AS (
    SELECT d.schema_name, d.table_name, d.snapshot_date, d.line
    FROM data d JOIN day_pairs USING (schema_name, table_name, snapshot_date)
    WHERE NOT EXISTS (
        SELECT 1 FROM data p
        WHERE p.schema_name = d.schema_name AND p.table_name = d.table_name
          AND p.snapshot_date = d.snapshot_date - 1 AND p.line = d.line)
)"""
