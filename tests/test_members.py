import datetime as dt
import math

import pytest

from tests.conftest import sf_dir
from tests.oracle import assert_matches_sql
from tidemark.operators.typed import with_fingerprint
from tidemark.plans import members

P, C = dt.date(2024, 5, 8), dt.date(2024, 5, 9)
F, L = dt.date(2024, 5, 1), dt.date(2024, 5, 21)
PAIR = {"prev": "2024-05-08", "curr": "2024-05-09"}
SPAN = {"first": "2024-05-01", "last": "2024-05-21"}

CASES = [
    ("typed_snapshot_diff", lambda s, d: members.run_typed_snapshot_diff(s, d, P, C), members.TYPED_SNAPSHOT_DIFF_SQL,
     PAIR),
    ("typed_removed_rows", lambda s, d: members.run_typed_removed_rows(s, d, P, C), members.TYPED_REMOVED_ROWS_SQL,
     PAIR),
    ("typed_daily_deltas", lambda s, d: members.run_typed_daily_deltas(s, d, F, L), members.TYPED_DAILY_DELTAS_SQL,
     SPAN),
    ("typed_keyed_changes", lambda s, d: members.run_typed_keyed_changes(s, d, F, L),
     members.TYPED_KEYED_CHANGES_SQL, SPAN),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,run,sql,params", CASES, ids=[c[0] for c in CASES])
def test_matches_result_sql(spark, sf, name, run, sql, params):
    d = sf_dir(sf)
    assert_matches_sql(run(spark, d), d, sql.format(**params))


def _canon(v):
    """Python statement of the equality rules: NaN alike, -0.0 as 0.0, lists in order."""
    if isinstance(v, float):
        return "nan" if math.isnan(v) else (0.0 if v == 0 else v)
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_canon(x) for x in v))
    if hasattr(v, "asDict"):
        return ("struct", tuple(sorted((k, _canon(x)) for k, x in v.asDict().items())))
    return v


def test_typed_fingerprint_equal_exactly_when_rows_equal(spark):
    d = sf_dir("odd")
    rows = spark.read.parquet(f"{d}/member_snapshots.parquet")
    got = with_fingerprint(rows).collect()
    by_fp, by_value = {}, {}
    for r in got:
        key = tuple(_canon(r[c]) for c in rows.columns if c != "snapshot_date")
        by_fp.setdefault(r.fingerprint, set()).add(key)
        by_value.setdefault(key, set()).add(r.fingerprint)
    assert all(len(v) == 1 for v in by_fp.values())
    assert all(len(v) == 1 for v in by_value.values())
    # Column order does not change the fingerprint.
    shuffled = rows.select(*reversed(rows.columns))
    assert {r.fingerprint for r in with_fingerprint(shuffled).collect()} == set(by_fp)


def test_scd2_history_matches_brute_force(spark):
    d = sf_dir("sf0.01")
    got = members.run_member_scd2_history(spark, d, F, L).collect()
    rows = spark.read.parquet(f"{d}/member_snapshots.parquet").collect()
    cols = [c for c in rows[0].__fields__ if c != "snapshot_date"]
    per = {}
    for r in rows:
        per.setdefault(r.member_id, {})[r.snapshot_date] = tuple(_canon(r[c]) for c in cols)
    days = [F + dt.timedelta(days=i) for i in range(21)]
    want = set()
    for m, by_day in per.items():
        run_start, run_val, prev_day = None, None, None
        for day in days:
            v = by_day.get(day)
            if run_val is not None and (v != run_val or v is None):
                want.add((m, run_start, day))
                run_start, run_val = None, None
            if v is not None and run_val is None:
                run_start, run_val = day, v
        if run_val is not None:
            want.add((m, run_start, None))
    assert {(r.member_id, r.valid_from, r.valid_to) for r in got} == want
    assert got[0].__fields__[:3] == ["valid_from", "valid_to", "member_id"]


def test_scd2_history_refuses_two_versions_on_one_day(spark):
    with pytest.raises(members.AmbiguousDayError, match="member_id"):
        members.run_member_scd2_history(spark, sf_dir("odd"), F, L)


def test_typed_text_export_one_line_per_delta_row(spark):
    d = sf_dir("sf0.01")
    out = members.run_typed_text_export(spark, d, F, L).collect()
    delta = members.run_typed_daily_deltas(spark, d, F, L)
    assert len(out) == delta.count()
    assert all("\n" not in r.line and r.line.startswith("{") for r in out)
