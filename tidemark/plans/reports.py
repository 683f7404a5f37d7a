"""Runnable reports over a backup source folder: day-over-day deltas and trends, line
histories, listing checks, profiles, old-dump inspection, request validation and sketches.

Each ``run_*`` takes ``(spark, source_dir, ...)`` and returns a lazy DataFrame; nothing is
written. ``*_SQL`` constants state the exact results in DuckDB SQL over the same tables
(``{first}``/``{last}`` bound the day span as ISO dates). Estimating reports (sketches,
samples, forecasts, scores) have no SQL: their results are not exact by design.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import diff, history, index, layout, listing, requests, sketches, trends
from tidemark.plans.sql import BACKUP_CTES, DAILY_DELTA_CTE, DAY_PAIRS_CTE
from tidemark.sources.tables import read_backup_tables, read_table

# --- day over day ----------------------------------------------------------------------------


def run_daily_deltas(spark: SparkSession, source_dir: str, first, last) -> DataFrame:
    return history.daily_deltas(read_backup_tables(spark, source_dir), first, last)


DAILY_DELTAS_SQL = "WITH" + BACKUP_CTES + "," + DAY_PAIRS_CTE + "," + DAILY_DELTA_CTE + "\nSELECT * FROM daily_delta"

#: Per day pair: delta size with repeats, distinct, and D's total lines.
_SIZES_CTE = """,
new_n AS (
    SELECT schema_name, table_name, snapshot_date, count(*) AS n, count(DISTINCT line) AS nd
    FROM daily_delta GROUP BY ALL
),
tot AS (SELECT schema_name, table_name, snapshot_date, count(*) AS n FROM data GROUP BY ALL),
sizes AS (
    SELECT dp.schema_name, dp.table_name, dp.snapshot_date,
           coalesce(nn.n, 0)::BIGINT AS new_lines, coalesce(nn.nd, 0)::BIGINT AS distinct_new,
           coalesce(t.n, 0)::BIGINT AS total_lines
    FROM day_pairs dp
    LEFT JOIN new_n nn USING (schema_name, table_name, snapshot_date)
    LEFT JOIN tot t USING (schema_name, table_name, snapshot_date)
)"""

_DAILY_SIZES = "WITH" + BACKUP_CTES + "," + DAY_PAIRS_CTE + "," + DAILY_DELTA_CTE + _SIZES_CTE


def run_change_rate_trend(spark: SparkSession, source_dir: str, first, last) -> DataFrame:
    return trends.change_rate_trend(history.daily_delta_sizes(read_backup_tables(spark, source_dir), first, last))


CHANGE_RATE_TREND_SQL = (
    _DAILY_SIZES
    + """,
rated AS (
    SELECT schema_name, table_name, snapshot_date, new_lines, total_lines,
           CASE WHEN total_lines > 0 THEN new_lines / total_lines END::DOUBLE AS change_rate
    FROM sizes
)
SELECT a.*, (SELECT avg(b.change_rate) FROM rated b
             WHERE b.schema_name = a.schema_name AND b.table_name = a.table_name
               AND b.snapshot_date BETWEEN a.snapshot_date - 6 AND a.snapshot_date) AS rate_7d
FROM rated a"""
)


def run_top_changing_tables(spark: SparkSession, source_dir: str, first, last, k: int = 5) -> DataFrame:
    return trends.top_changing(history.daily_delta_sizes(read_backup_tables(spark, source_dir), first, last), k)


TOP_CHANGING_TABLES_SQL = (
    _DAILY_SIZES
    + """
SELECT snapshot_date, rank, schema_name, table_name, new_lines FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_date
                                 ORDER BY new_lines DESC, schema_name, table_name)::INT AS rank
    FROM sizes)
WHERE rank <= 5"""
)


def run_table_churn_by_schema(spark: SparkSession, source_dir: str, first, last) -> DataFrame:
    return trends.churn_by_schema(history.daily_delta_sizes(read_backup_tables(spark, source_dir), first, last))


TABLE_CHURN_BY_SCHEMA_SQL = (
    _DAILY_SIZES
    + """
SELECT snapshot_date, schema_name, count(*)::BIGINT AS tables, sum(new_lines)::BIGINT AS new_lines,
       sum(distinct_new)::BIGINT AS distinct_new
FROM sizes GROUP BY GROUPING SETS ((snapshot_date, schema_name), (snapshot_date))"""
)


def run_snapshot_equal(spark: SparkSession, source_dir: str, first, last) -> DataFrame:
    return history.snapshot_equal(read_backup_tables(spark, source_dir), first, last)


SNAPSHOT_EQUAL_SQL = (
    "WITH" + BACKUP_CTES + "," + DAY_PAIRS_CTE + """,
cnt AS (SELECT schema_name, table_name, snapshot_date, line, count(*) AS n FROM data GROUP BY ALL),
today AS (SELECT c.* FROM cnt c JOIN day_pairs USING (schema_name, table_name, snapshot_date)),
yest AS (
    SELECT p.schema_name, p.table_name, p.snapshot_date + 1 AS snapshot_date, p.line, p.n
    FROM cnt p JOIN day_pairs d
      ON d.schema_name = p.schema_name AND d.table_name = p.table_name AND d.snapshot_date = p.snapshot_date + 1
),
fo AS (
    SELECT coalesce(t.schema_name, y.schema_name) AS s, coalesce(t.table_name, y.table_name) AS tb,
           coalesce(t.snapshot_date, y.snapshot_date) AS d, t.n AS tn, y.n AS yn
    FROM today t FULL OUTER JOIN yest y
      ON t.schema_name = y.schema_name AND t.table_name = y.table_name
     AND t.snapshot_date = y.snapshot_date AND t.line = y.line
)
SELECT dp.schema_name, dp.table_name, dp.snapshot_date,
       coalesce(bool_and(fo.yn IS NOT NULL) FILTER (WHERE fo.tn IS NOT NULL), true) AS no_new_lines,
       coalesce(bool_and(fo.yn IS NOT NULL AND fo.tn IS NOT NULL) FILTER (WHERE fo.s IS NOT NULL), true) AS same_set,
       coalesce(bool_and(fo.yn IS NOT DISTINCT FROM fo.tn) FILTER (WHERE fo.s IS NOT NULL), true) AS same_bag,
       coalesce(sum(fo.tn), 0) = coalesce(sum(fo.yn), 0) AS same_count
FROM day_pairs dp LEFT JOIN fo ON fo.s = dp.schema_name AND fo.tb = dp.table_name AND fo.d = dp.snapshot_date
GROUP BY ALL"""
)


def run_daily_churn(spark: SparkSession, source_dir: str, first, last) -> DataFrame:
    return history.daily_churn(read_backup_tables(spark, source_dir), first, last)


DAILY_CHURN_SQL = (
    "WITH" + BACKUP_CTES + "," + DAY_PAIRS_CTE + """,
cnt AS (SELECT schema_name, table_name, snapshot_date, line, count(*) AS n FROM data GROUP BY ALL),
tot AS (SELECT schema_name, table_name, snapshot_date, sum(n) AS n FROM cnt GROUP BY ALL)
SELECT dp.schema_name, dp.table_name, dp.snapshot_date,
    coalesce((SELECT sum(c.n) FROM cnt c WHERE c.schema_name = dp.schema_name AND c.table_name = dp.table_name
              AND c.snapshot_date = dp.snapshot_date AND NOT EXISTS (
                  SELECT 1 FROM cnt q WHERE q.schema_name = c.schema_name AND q.table_name = c.table_name
                  AND q.snapshot_date = c.snapshot_date - 1 AND q.line = c.line)), 0)::BIGINT AS new_lines,
    coalesce((SELECT sum(c.n) FROM cnt c WHERE c.schema_name = dp.schema_name AND c.table_name = dp.table_name
              AND c.snapshot_date = dp.snapshot_date - 1 AND NOT EXISTS (
                  SELECT 1 FROM cnt q WHERE q.schema_name = c.schema_name AND q.table_name = c.table_name
                  AND q.snapshot_date = c.snapshot_date + 1 AND q.line = c.line)), 0)::BIGINT AS removed_lines,
    (coalesce((SELECT t.n FROM tot t WHERE t.schema_name = dp.schema_name AND t.table_name = dp.table_name
               AND t.snapshot_date = dp.snapshot_date), 0)
     - coalesce((SELECT t.n FROM tot t WHERE t.schema_name = dp.schema_name AND t.table_name = dp.table_name
                 AND t.snapshot_date = dp.snapshot_date - 1), 0))::BIGINT AS net_change
FROM day_pairs dp"""
)


# --- line histories --------------------------------------------------------------------------


def run_record_first_seen(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.record_first_seen(read_backup_tables(spark, source_dir))


RECORD_FIRST_SEEN_SQL = (
    "WITH" + BACKUP_CTES + """
SELECT schema_name, table_name, line, min(snapshot_date) AS first_seen,
       count(DISTINCT snapshot_date)::INT AS days_seen
FROM data GROUP BY ALL"""
)


def run_record_lifespan(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.record_lifespan(read_backup_tables(spark, source_dir))


RECORD_LIFESPAN_SQL = (
    "WITH" + BACKUP_CTES + """,
present AS (SELECT DISTINCT schema_name, table_name, line, snapshot_date FROM data),
pb AS (
    SELECT schema_name, table_name, snapshot_date,
           lag(snapshot_date) OVER (PARTITION BY schema_name, table_name ORDER BY snapshot_date) AS prev_backup
    FROM backups
),
firsts AS (SELECT schema_name, table_name, line, min(snapshot_date) AS f FROM present GROUP BY ALL),
marked AS (
    SELECT p.*, pb.prev_backup, firsts.f,
           q.line IS NOT NULL AS in_prev
    FROM present p
    JOIN firsts USING (schema_name, table_name, line)
    LEFT JOIN pb USING (schema_name, table_name, snapshot_date)
    LEFT JOIN present q
      ON q.schema_name = p.schema_name AND q.table_name = p.table_name AND q.line = p.line
     AND q.snapshot_date = pb.prev_backup
)
SELECT schema_name, table_name, line, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
       count(*) FILTER (WHERE snapshot_date > f AND prev_backup IS NOT NULL AND NOT in_prev)::INT AS returns
FROM marked GROUP BY ALL"""
)


def run_never_seen_before(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.never_seen_before(read_backup_tables(spark, source_dir))


NEVER_SEEN_BEFORE_SQL = (
    "WITH" + BACKUP_CTES + """,
firsts AS (SELECT schema_name, table_name, min(snapshot_date) AS f FROM snapshot_lines GROUP BY ALL)
SELECT d.schema_name, d.table_name, d.snapshot_date, d.line
FROM data d JOIN firsts USING (schema_name, table_name)
WHERE d.snapshot_date > firsts.f AND NOT EXISTS (
    SELECT 1 FROM data e
    WHERE e.schema_name = d.schema_name AND e.table_name = d.table_name
      AND e.line = d.line AND e.snapshot_date < d.snapshot_date)"""
)


def run_duplicate_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.duplicate_lines(read_backup_tables(spark, source_dir))


DUPLICATE_LINES_SQL = (
    "WITH" + BACKUP_CTES + """
SELECT schema_name, table_name, snapshot_date, line, count(*)::BIGINT AS copies
FROM data GROUP BY ALL HAVING count(*) >= 2"""
)


# --- listing checks and profiles -------------------------------------------------------------

_BACKUP_FILES_CTE = """
bf AS (
    SELECT *, try_strptime(dump_dir, '%Y%m%d')::DATE AS snapshot_date FROM snapshot_files
    WHERE regexp_full_match(dump_dir, '[0-9]{{8}}')
)"""


def run_header_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return listing.header_check(read_table(spark, source_dir, "snapshot_files"))


HEADER_CHECK_SQL = (
    "WITH" + _BACKUP_FILES_CTE + """
SELECT schema_name, table_name, snapshot_date FROM bf GROUP BY ALL
HAVING count(*) FILTER (WHERE file_name = '_HEADER_000') = 0"""
)


def run_header_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    return listing.header_drift(read_table(spark, source_dir, "snapshot_lines"))


HEADER_DRIFT_SQL = (
    "WITH" + BACKUP_CTES + """
SELECT h.schema_name, h.table_name, h.snapshot_date, o.header AS old_header, h.header AS new_header
FROM headers h JOIN headers o
  ON o.schema_name = h.schema_name AND o.table_name = h.table_name AND o.snapshot_date = h.snapshot_date - 1
WHERE h.header <> o.header"""
)


def run_late_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return listing.late_files(read_table(spark, source_dir, "snapshot_files"))


LATE_FILES_SQL = (
    "WITH" + _BACKUP_FILES_CTE + """
SELECT file_path, schema_name, table_name, snapshot_date, modified_at,
       (datediff('day', snapshot_date + 1, modified_at::DATE) + 1)::INT AS days_late
FROM bf WHERE modified_at >= (snapshot_date + 1)::TIMESTAMP"""
)


def run_missing_snapshots(spark: SparkSession, source_dir: str, first, last) -> DataFrame:
    return listing.missing_snapshots(
        read_table(spark, source_dir, "batch_tables"), read_table(spark, source_dir, "snapshot_files"), first, last
    )


_BATCH_TABLES_CTE = """
listed AS (
    SELECT DISTINCT split_part(lower(trim(table_ref)), '.', 1) AS schema_name,
                    split_part(lower(trim(table_ref)), '.', 2) AS table_name
    FROM batch_tables WHERE enabled
)"""

MISSING_SNAPSHOTS_SQL = (
    "WITH" + _BACKUP_FILES_CTE + "," + _BATCH_TABLES_CTE + """,
days AS (SELECT range::DATE AS snapshot_date FROM range(DATE '{first}', DATE '{last}' + 1, INTERVAL 1 DAY))
SELECT l.schema_name, l.table_name, d.snapshot_date FROM listed l, days d
WHERE NOT EXISTS (SELECT 1 FROM bf WHERE bf.schema_name = l.schema_name AND bf.table_name = l.table_name
                  AND bf.snapshot_date = d.snapshot_date)"""
)


def run_table_coverage(spark: SparkSession, source_dir: str, first, last) -> DataFrame:
    return listing.table_coverage(read_backup_tables(spark, source_dir), first, last)


TABLE_COVERAGE_SQL = (
    "WITH" + BACKUP_CTES + """,
cat AS (
    SELECT schema_name, table_name, try_strptime(dump_dir, '%Y%m%d')::DATE AS snapshot_date,
           bool_or(file_name = '_HEADER_000') AS has_header
    FROM snapshot_files WHERE regexp_full_match(dump_dir, '[0-9]{{8}}') GROUP BY ALL
),
n AS (SELECT schema_name, table_name, snapshot_date, count(*) AS n FROM data GROUP BY ALL)
SELECT c.schema_name, c.table_name, min(c.snapshot_date) AS first_day, max(c.snapshot_date) AS last_day,
       count(*)::INT AS days_present, count(*) FILTER (WHERE n.n IS NULL)::INT AS days_empty,
       ((DATE '{last}' - DATE '{first}' + 1)
        - count(*) FILTER (WHERE c.snapshot_date BETWEEN DATE '{first}' AND DATE '{last}'))::INT AS days_missing,
       count(*) FILTER (WHERE NOT c.has_header)::INT AS days_no_header
FROM cat c LEFT JOIN n USING (schema_name, table_name, snapshot_date)
GROUP BY c.schema_name, c.table_name"""
)


def run_snapshot_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return listing.snapshot_profile(read_backup_tables(spark, source_dir))


SNAPSHOT_PROFILE_SQL = (
    "WITH" + BACKUP_CTES + """,
cat AS (
    SELECT schema_name, table_name, try_strptime(dump_dir, '%Y%m%d')::DATE AS snapshot_date,
           count(*) FILTER (WHERE NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.'))::BIGINT
               AS data_files,
           coalesce(sum(size_bytes) FILTER (WHERE NOT starts_with(file_name, '_')
                                            AND NOT starts_with(file_name, '.')), 0)::BIGINT AS data_bytes,
           bool_or(file_name = '_HEADER_000') AS has_header
    FROM snapshot_files WHERE regexp_full_match(dump_dir, '[0-9]{{8}}') GROUP BY ALL
),
st AS (
    SELECT schema_name, table_name, snapshot_date, count(*) AS data_lines, count(DISTINCT line) AS distinct_lines,
           count(*) FILTER (WHERE line = '') AS empty_lines
    FROM data GROUP BY ALL
)
SELECT c.schema_name, c.table_name, c.snapshot_date, c.data_files, c.data_bytes,
       coalesce(st.data_lines, 0)::BIGINT AS data_lines, coalesce(st.distinct_lines, 0)::BIGINT AS distinct_lines,
       coalesce(st.empty_lines, 0)::BIGINT AS empty_lines, c.has_header
FROM cat c LEFT JOIN st USING (schema_name, table_name, snapshot_date)"""
)


# --- old hashed dumps ------------------------------------------------------------------------


def run_index_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    return index.index_scan(read_table(spark, source_dir, "index_lines"))


_DUMP_PARTS_CTE = r"""
parts AS (
    SELECT *, contains(packed, '^') AS has_caret,
           regexp_extract(packed, '(?s)^(.*)\^', 1) AS rec,
           regexp_extract(packed, '(?s)\^([^^]*)$', 1) AS tail,
           try_strptime(left(dump_dir, 8), '%Y%m%d')::DATE AS snapshot_date
    FROM index_lines
)"""

INDEX_SCAN_SQL = (
    "WITH" + _DUMP_PARTS_CTE + """
SELECT snapshot_date, schema_name, table_name, file_name, rec AS row, TRY_CAST(tail AS BIGINT) AS hash
FROM parts WHERE has_caret AND regexp_full_match(tail, '-?[0-9]{{1,19}}') AND TRY_CAST(tail AS BIGINT) IS NOT NULL"""
)


def run_index_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    return index.index_quarantine(read_table(spark, source_dir, "index_lines"))


INDEX_QUARANTINE_SQL = (
    "WITH" + _DUMP_PARTS_CTE + """
SELECT dump_dir, schema_name, table_name, file_name, packed, reason FROM (
    SELECT *, CASE
        WHEN NOT has_caret THEN 'no caret'
        WHEN NOT regexp_full_match(tail, '-?[0-9]{{1,19}}') OR TRY_CAST(tail AS BIGINT) IS NULL THEN 'bad hash'
        WHEN contains(rec, '^') THEN 'caret in record'
        WHEN contains(rec, '"') THEN 'quote in record'
        WHEN rec = '' THEN 'empty record' END AS reason
    FROM parts)
WHERE reason IS NOT NULL"""
)


def run_index_content_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return index.index_content_check(read_table(spark, source_dir, "index_lines"), read_backup_tables(spark, source_dir))


INDEX_CONTENT_CHECK_SQL = (
    "WITH" + BACKUP_CTES + "," + _DUMP_PARTS_CTE + """,
dumps AS (
    SELECT schema_name, table_name, snapshot_date, CASE WHEN has_caret THEN rec ELSE packed END AS row FROM parts
),
keys AS (SELECT DISTINCT schema_name, table_name, snapshot_date FROM dumps),
dc AS (SELECT schema_name, table_name, snapshot_date, row, count(*) AS n FROM dumps GROUP BY ALL),
bc AS (
    SELECT d.schema_name, d.table_name, d.snapshot_date, d.line AS row, count(*) AS n
    FROM data d JOIN keys USING (schema_name, table_name, snapshot_date) WHERE d.line <> '' GROUP BY ALL
),
per AS (
    SELECT coalesce(dc.schema_name, bc.schema_name) AS schema_name, coalesce(dc.table_name, bc.table_name) AS table_name,
           coalesce(dc.snapshot_date, bc.snapshot_date) AS snapshot_date,
           coalesce(dc.n, 0) AS dn, coalesce(bc.n, 0) AS bn
    FROM dc FULL OUTER JOIN bc
      ON dc.schema_name = bc.schema_name AND dc.table_name = bc.table_name
     AND dc.snapshot_date = bc.snapshot_date AND dc.row = bc.row
)
SELECT k.schema_name, k.table_name, k.snapshot_date,
       coalesce(sum(dn), 0)::BIGINT AS dump_lines, coalesce(sum(bn), 0)::BIGINT AS backup_lines,
       coalesce(sum(greatest(bn - dn, 0)), 0)::BIGINT AS missing, coalesce(sum(greatest(dn - bn, 0)), 0)::BIGINT AS extra
FROM keys k LEFT JOIN per USING (schema_name, table_name, snapshot_date)
GROUP BY k.schema_name, k.table_name, k.snapshot_date"""
)


def run_index_validity(spark: SparkSession, source_dir: str) -> DataFrame:
    return index.index_validity(read_table(spark, source_dir, "snapshot_files"))


INDEX_VALIDITY_SQL = """
WITH dumps AS (
    SELECT schema_name, table_name, dump_dir, bool_or(file_name = '_SUCCESS') AS complete,
           max(modified_at) FILTER (WHERE file_name = '_SUCCESS') AS m, max(modified_at) AS newest
    FROM snapshot_files WHERE regexp_full_match(dump_dir, '[0-9]{{8}}H') GROUP BY ALL
),
bk AS (
    SELECT schema_name, table_name, dump_dir, max(modified_at) AS newest
    FROM snapshot_files WHERE regexp_full_match(dump_dir, '[0-9]{{8}}') GROUP BY ALL
)
SELECT d.schema_name, d.table_name, try_strptime(left(d.dump_dir, 8), '%Y%m%d')::DATE AS snapshot_date,
       d.complete, coalesce(b.newest > coalesce(d.m, d.newest), false) AS stale,
       coalesce(d.m, d.newest) AS built_at,
       CASE WHEN NOT d.complete THEN 'incomplete'
            WHEN coalesce(b.newest > coalesce(d.m, d.newest), false) THEN 'stale' ELSE 'foreign' END AS verdict
FROM dumps d LEFT JOIN bk b
  ON b.schema_name = d.schema_name AND b.table_name = d.table_name AND b.dump_dir = left(d.dump_dir, 8)"""


# --- requests --------------------------------------------------------------------------------


def run_request_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    return requests.validate_requests(read_table(spark, source_dir, "delta_requests")).drop("dup_root")


#: Validated requests as CTE ``x``: one row per request_id with resolved dates and reason.
REQUEST_CTES = r"""
r AS (SELECT DISTINCT ON (request_id) * FROM delta_requests ORDER BY request_id),
v AS (
    SELECT request_id, trim(table_ref) AS t, prev_date AS p0, dup_root,
           CASE WHEN curr_date IS NULL THEN submitted_at::DATE
                WHEN regexp_full_match(curr_date, '[0-9]{{8}}') THEN try_strptime(curr_date, '%Y%m%d')::DATE END AS c
    FROM r
),
w AS (
    SELECT *, CASE WHEN p0 IS NULL THEN c - 1
                   WHEN regexp_full_match(p0, '[0-9]{{8}}') THEN try_strptime(p0, '%Y%m%d')::DATE END AS p
    FROM v
),
x AS (
    SELECT *, CASE WHEN c IS NULL THEN 'bad curr date' WHEN p IS NULL THEN 'bad prev date'
                   WHEN p >= c THEN 'prev not before curr'
                   WHEN NOT regexp_full_match(t, '[^.\s]+\.[^.\s]+') THEN 'bad table' END AS reason
    FROM w
)"""

REQUEST_VALIDATION_SQL = (
    "WITH" + REQUEST_CTES
    + "\nSELECT request_id, t AS table_ref, p AS prev_date, c AS curr_date, reason IS NULL AS valid, reason FROM x"
)


# --- estimates -------------------------------------------------------------------------------


def run_approx_snapshot_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_snapshot_cardinality(read_backup_tables(spark, source_dir))


def run_approx_delta_count(spark: SparkSession, source_dir: str, prev, curr) -> DataFrame:
    return sketches.approx_delta_count(read_backup_tables(spark, source_dir), prev, curr)


def run_approx_line_length_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_line_length_quantiles(read_backup_tables(spark, source_dir))


def run_sampled_delta(
    spark: SparkSession, source_dir: str, prev, curr, fraction: float = 0.01, seed: int | None = None
) -> DataFrame:
    delta = diff.snapshot_diff(read_backup_tables(spark, source_dir), prev, curr)
    return sketches.sample_rows(delta, fraction, seed).select("schema_name", "table_name", "line")


def run_fingerprint_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.fingerprint_collisions(read_backup_tables(spark, source_dir))


def run_delta_size_forecast(spark: SparkSession, source_dir: str, first, last) -> DataFrame:
    return trends.delta_size_forecast(history.daily_delta_sizes(read_backup_tables(spark, source_dir), first, last))


def run_delta_anomaly_scores(spark: SparkSession, source_dir: str, first, last) -> DataFrame:
    return trends.delta_anomaly_scores(history.daily_delta_sizes(read_backup_tables(spark, source_dir), first, last))



def run_layout_change_delta(spark: SparkSession, source_dir: str) -> DataFrame:
    return layout.layout_change_delta(read_table(spark, source_dir, "snapshot_lines"))


LAYOUT_CHANGE_DELTA_SQL = "WITH" + BACKUP_CTES + r""",
one_header AS (
    SELECT schema_name, table_name, snapshot_date, string_split(min(header), '|') AS names, min(header) AS header
    FROM headers GROUP BY ALL HAVING min(header) = max(header)
),
changed AS (
    SELECT c.*, p.names AS prev_names,
           list_filter(c.names, lambda n: len(list_filter(c.names, lambda x: x = n)) = 1
                                      AND len(list_filter(p.names, lambda x: x = n)) = 1) AS shared
    FROM one_header c JOIN one_header p ON p.schema_name = c.schema_name AND p.table_name = c.table_name
     AND p.snapshot_date = c.snapshot_date - 1 AND p.header <> c.header
),
now AS (
    SELECT d.*, CASE WHEN len(string_split(line, '|')) = len(names) AND len(shared) > 0
                     THEN list_transform(shared, lambda n: string_split(line, '|')[list_position(names, n)]) END AS key
    FROM data d JOIN changed USING (schema_name, table_name, snapshot_date)
),
before AS (
    SELECT DISTINCT d.schema_name, d.table_name, d.snapshot_date + 1 AS snapshot_date,
           list_transform(shared, lambda n: string_split(line, '|')[list_position(prev_names, n)]) AS key
    FROM data d JOIN changed c ON c.schema_name = d.schema_name AND c.table_name = d.table_name
     AND c.snapshot_date = d.snapshot_date + 1
    WHERE len(string_split(line, '|')) = len(prev_names) AND len(shared) > 0
)
SELECT schema_name, table_name, snapshot_date, line FROM now n WHERE key IS NULL OR NOT EXISTS (
    SELECT 1 FROM before b WHERE b.schema_name = n.schema_name AND b.table_name = n.table_name
      AND b.snapshot_date = n.snapshot_date AND b.key = n.key)"""
