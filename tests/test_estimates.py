import datetime as dt
import math

import pytest

from tests.conftest import sf_dir
from tests.oracle import duck_rows
from tidemark.plans import deltas, reports

P, C = dt.date(2024, 5, 14), dt.date(2024, 5, 15)
PAIR = {"prev": P.isoformat(), "curr": C.isoformat()}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_delta_count_within_tolerance(spark, sf):
    d = sf_dir(sf)
    est = {(r.schema_name, r.table_name): r for r in reports.run_approx_delta_count(spark, d, P, C).collect()}
    exact = {(r.schema_name, r.table_name): r for r in deltas.run_delta_count(spark, d, P, C).collect()}
    assert est.keys() == exact.keys()
    for k, r in est.items():
        assert abs(r.estimate - exact[k].distinct_new) <= 0.05 * r.exact_total + 2, (k, r, exact[k])


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_snapshot_cardinality_within_tolerance(spark, sf):
    d = sf_dir(sf)
    got = {(r.schema_name, r.table_name, r.snapshot_date): r.approx_distinct
           for r in reports.run_approx_snapshot_cardinality(spark, d).collect()}
    _, rows = duck_rows(d, reports.SNAPSHOT_PROFILE_SQL.format())
    want = {(r[0], r[1], r[2]): r[6] for r in rows}
    assert got.keys() == want.keys()
    for k, v in got.items():
        assert abs(v - want[k]) <= max(0.05 * want[k], 2), (k, v, want[k])


def test_line_length_quantiles_rank_error(spark):
    d = sf_dir("sf0.01")
    got = reports.run_approx_line_length_quantiles(spark, d).collect()
    _, rows = duck_rows(d, "SELECT schema_name, table_name, length(line) FROM snapshot_lines "
                           "WHERE NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')")
    lengths = {}
    for s, t, n in rows:
        lengths.setdefault((s, t), []).append(n)
    for r in got:
        xs = sorted(lengths[(r.schema_name, r.table_name)])
        n = len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r, q)


def test_sampled_delta_is_a_sub_bag_of_the_delta(spark):
    d = sf_dir("sf0.1")
    delta = deltas.run_snapshot_diff(spark, d, P, C).select("schema_name", "table_name", "line")
    n = delta.count()
    sample = reports.run_sampled_delta(spark, d, P, C, fraction=0.01, seed=7)
    rows = sample.collect()
    assert abs(len(rows) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2
    assert sample.exceptAll(delta).count() == 0


def test_forecast_and_anomaly_scores_run(spark):
    d = sf_dir("sf0.01")
    f = reports.run_delta_size_forecast(spark, d, dt.date(2024, 5, 1), dt.date(2024, 5, 21)).collect()
    assert f and all(r.forecast_new_lines >= 0 for r in f)
    a = reports.run_delta_anomaly_scores(spark, d, dt.date(2024, 5, 1), dt.date(2024, 5, 21)).collect()
    assert a and all(r.score is not None for r in a)
