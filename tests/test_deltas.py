import datetime as dt

import pytest

from tests.conftest import sf_dir
from tests.oracle import assert_matches_sql
from tidemark.functions.dates import BadDateError
from tidemark.operators.diff import MissingBackupError
from tidemark.plans import deltas

P, C = dt.date(2024, 5, 9), dt.date(2024, 5, 12)
PAIR = {"prev": P.isoformat(), "curr": C.isoformat()}

CASES = [
    ("snapshot_scan", lambda s, d: deltas.run_snapshot_scan(s, d), deltas.SNAPSHOT_SCAN_SQL, {}),
    ("row_fingerprint", lambda s, d: deltas.run_row_fingerprint(s, d), deltas.ROW_FINGERPRINT_SQL, {}),
    ("index_pack", lambda s, d: deltas.run_index_pack(s, d), deltas.INDEX_PACK_SQL, {}),
    ("key_projection", lambda s, d: deltas.run_key_projection(s, d), deltas.KEY_PROJECTION_SQL, {}),
    ("snapshot_diff", lambda s, d: deltas.run_snapshot_diff(s, d, P, C), deltas.SNAPSHOT_DIFF_SQL, PAIR),
    ("snapshot_diff_hashed", lambda s, d: deltas.run_snapshot_diff_hashed(s, d, P, C),
     deltas.SNAPSHOT_DIFF_HASHED_SQL, PAIR),
    ("removed_rows", lambda s, d: deltas.run_removed_rows(s, d, P, C), deltas.REMOVED_ROWS_SQL, PAIR),
    ("new_fingerprints", lambda s, d: deltas.run_new_fingerprints(s, d, P, C), deltas.NEW_FINGERPRINTS_SQL, PAIR),
    ("rows_for_fingerprints", lambda s, d: deltas.run_rows_for_fingerprints(s, d, P, C),
     deltas.ROWS_FOR_FINGERPRINTS_SQL, PAIR),
    ("delta_count", lambda s, d: deltas.run_delta_count(s, d, P, C), deltas.DELTA_COUNT_SQL, PAIR),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,run,sql,params", CASES, ids=[c[0] for c in CASES])
def test_matches_result_sql(spark, sf, name, run, sql, params):
    d = sf_dir(sf)
    assert_matches_sql(run(spark, d), d, sql.format(**params))


def test_snapshot_select_matches_and_fails_on_missing(spark):
    d = sf_dir("sf0.01")
    df = deltas.run_snapshot_select(spark, d, "tenant_00000.invoices", "20240505", "20240509")
    sql = deltas.SNAPSHOT_SELECT_SQL.format(schema="tenant_00000", table="invoices", prev="2024-05-05",
                                            curr="2024-05-09")
    assert assert_matches_sql(df, d, sql) > 0
    with pytest.raises(BadDateError, match="20240230"):
        deltas.run_snapshot_select(spark, d, "tenant_00000.invoices", "20240230", "20240509")
    with pytest.raises(BadDateError, match="2024-05-07"):
        deltas.run_snapshot_select(spark, d, "tenant_00000.invoices", "2024-05-07", "20240509")
    with pytest.raises(MissingBackupError, match="20230101"):
        deltas.run_snapshot_select(spark, d, "tenant_00000.invoices", "20230101", "20240509")
