import datetime as dt

import pytest

from tests.conftest import sf_dir
from tests.oracle import assert_matches_sql
from tidemark.plans import reports as r

SPAN = {"first": "2024-05-01", "last": "2024-05-21"}
F, L = dt.date(2024, 5, 1), dt.date(2024, 5, 21)

CASES = [
    ("daily_deltas", lambda s, d: r.run_daily_deltas(s, d, F, L), r.DAILY_DELTAS_SQL, SPAN),
    ("change_rate_trend", lambda s, d: r.run_change_rate_trend(s, d, F, L), r.CHANGE_RATE_TREND_SQL, SPAN),
    ("top_changing_tables", lambda s, d: r.run_top_changing_tables(s, d, F, L), r.TOP_CHANGING_TABLES_SQL, SPAN),
    ("table_churn_by_schema", lambda s, d: r.run_table_churn_by_schema(s, d, F, L), r.TABLE_CHURN_BY_SCHEMA_SQL,
     SPAN),
    ("snapshot_equal", lambda s, d: r.run_snapshot_equal(s, d, F, L), r.SNAPSHOT_EQUAL_SQL, SPAN),
    ("daily_churn", lambda s, d: r.run_daily_churn(s, d, F, L), r.DAILY_CHURN_SQL, SPAN),
    ("record_first_seen", r.run_record_first_seen, r.RECORD_FIRST_SEEN_SQL, {}),
    ("record_lifespan", r.run_record_lifespan, r.RECORD_LIFESPAN_SQL, {}),
    ("never_seen_before", r.run_never_seen_before, r.NEVER_SEEN_BEFORE_SQL, {}),
    ("duplicate_lines", r.run_duplicate_lines, r.DUPLICATE_LINES_SQL, {}),
    ("header_check", r.run_header_check, r.HEADER_CHECK_SQL, {}),
    ("header_drift", r.run_header_drift, r.HEADER_DRIFT_SQL, {}),
    ("late_files", r.run_late_files, r.LATE_FILES_SQL, {}),
    ("missing_snapshots", lambda s, d: r.run_missing_snapshots(s, d, F, L), r.MISSING_SNAPSHOTS_SQL, SPAN),
    ("table_coverage", lambda s, d: r.run_table_coverage(s, d, F, L), r.TABLE_COVERAGE_SQL, SPAN),
    ("snapshot_profile", r.run_snapshot_profile, r.SNAPSHOT_PROFILE_SQL, {}),
    ("index_scan", r.run_index_scan, r.INDEX_SCAN_SQL, {}),
    ("index_quarantine", r.run_index_quarantine, r.INDEX_QUARANTINE_SQL, {}),
    ("index_content_check", r.run_index_content_check, r.INDEX_CONTENT_CHECK_SQL, {}),
    ("index_validity", r.run_index_validity, r.INDEX_VALIDITY_SQL, {}),
    ("request_validation", r.run_request_validation, r.REQUEST_VALIDATION_SQL, {}),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,run,sql,params", CASES, ids=[c[0] for c in CASES])
def test_matches_result_sql(spark, sf, name, run, sql, params):
    d = sf_dir(sf)
    assert_matches_sql(run(spark, d), d, sql.format(**params))
