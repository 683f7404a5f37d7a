import datetime as dt

import pytest

from tests.conftest import sf_dir
from tests.oracle import assert_matches_sql, bag, duck_rows
from tidemark.operators import keyed
from tidemark.plans import stored
from tidemark.sources.tables import BackupSource, read_backup_tables

F, L = dt.date(2024, 5, 1), dt.date(2024, 5, 21)
SPAN = {"first": "2024-05-01", "last": "2024-05-21"}

CASES = [
    ("keyed_change_classes", lambda s, d: stored.run_keyed_change_classes(s, d, F, L),
     stored.KEYED_CHANGE_CLASSES_SQL, SPAN),
    ("delta_history_append", lambda s, d: stored.run_delta_history_append(s, d, F, L, reload_day="20240509"),
     stored.DELTA_HISTORY_APPEND_SQL, SPAN),
    ("current_state_merge", lambda s, d: stored.run_current_state_merge(s, d, F, L), stored.CURRENT_STATE_MERGE_SQL,
     SPAN),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,run,sql,params", CASES, ids=[c[0] for c in CASES])
def test_matches_result_sql(spark, sf, name, run, sql, params):
    d = sf_dir(sf)
    assert_matches_sql(run(spark, d), d, sql.format(**params))


def test_history_reload_replaces_only_its_day(spark, scratch_dir):
    d = sf_dir("sf0.01")
    src = read_backup_tables(spark, d)
    root = f"{scratch_dir}/history"
    days = [dt.date(2024, 5, 8), dt.date(2024, 5, 9), dt.date(2024, 5, 10)]
    once = bag(stored.delta_history_append(spark, src, days, root).collect())
    twice = bag(stored.delta_history_append(spark, src, [dt.date(2024, 5, 9)], root).collect())
    assert once == twice and sum(once.values()) > 0


def test_changed_fields_matches_brute_force(spark):
    d = sf_dir("sf0.01")
    got = bag(stored.run_changed_fields(spark, d, F, L).collect())
    _, rows = duck_rows(d, "SELECT schema_name, table_name, snapshot_date, file_name, line FROM snapshot_lines")
    _, files = duck_rows(d, "SELECT DISTINCT schema_name, table_name, dump_dir FROM snapshot_files "
                            "WHERE regexp_full_match(dump_dir, '[0-9]{8}')")
    exists = {(s, t, dt.datetime.strptime(x, "%Y%m%d").date()) for s, t, x in files}
    header, versions = {}, {}
    for s, t, day, f, line in rows:
        if f == "_HEADER_000":
            header[(s, t, day)] = line.split("|")
        elif not f.startswith(("_", ".")) and s.startswith("tenant_") and "|" in line:
            versions.setdefault((s, t, day, line.split("|", 1)[0]), set()).add(line)

    def fields(lines, names):
        """Field name -> set of values, for header names that are all different."""
        found = {}
        for line in lines:
            for i, v in enumerate(line.split("|")):
                found.setdefault(names[i] if i < len(names) else f"#{i + 1}", set()).add(v)
        return found

    want = []
    for (s, t, day, i), new in versions.items():
        before = day - dt.timedelta(days=1)
        old = versions.get((s, t, before, i))
        if (s, t, before) not in exists or (s, t, day) not in exists or not old or new == old:
            continue
        names, prev_names = header.get((s, t, day)), header.get((s, t, before))
        nk, ok = fields(new, names or prev_names or []), fields(old, prev_names or names or [])
        for name in set(nk) | set(ok):
            added, gone = nk.get(name, set()) - ok.get(name, set()), ok.get(name, set()) - nk.get(name, set())
            if added or gone:
                want.append((s, t, day, i, name, min(gone, default=None), min(added, default=None)))
    assert got == bag(want) and want


def test_current_state_rerun_of_a_day_changes_nothing(spark, scratch_dir):
    d = sf_dir("sf0.01")
    src = read_backup_tables(spark, d)
    root = f"{scratch_dir}/state"
    first = bag(stored.current_state_merge(spark, src, F, L, root).collect())
    stored.load_state_day(spark, f"{root}/daily_deltas", dt.date(2024, 5, 9), root)
    days = [F + dt.timedelta(days=i) for i in range(1, 21)]
    assert bag(stored.read_current_state(spark, root, days).collect()) == first and first


def test_changed_fields_with_a_repeated_header_name(spark):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    rows = [(d1, "tenant_1", "t", "_HEADER_000", "id|v|v"), (d2, "tenant_1", "t", "_HEADER_000", "id|v|v"),
            (d1, "tenant_1", "t", "p", "1|a|b"), (d2, "tenant_1", "t", "p", "1|c|b")]
    files = [(f"{d:%Y%m%d}/tenant_1/t/{f}", f"{d:%Y%m%d}", "tenant_1", "t", f, 1, dt.datetime(2024, 1, 3))
             for d in (d1, d2) for f in ("p", "_HEADER_000")]
    src = BackupSource(
        spark.createDataFrame(rows, "snapshot_date date, schema_name string, table_name string, file_name string, "
                                    "line string"),
        spark.createDataFrame(files, "file_path string, dump_dir string, schema_name string, table_name string, "
                                     "file_name string, size_bytes bigint, modified_at timestamp_ntz"),
    )
    got = [(r.field, r.old_value, r.new_value) for r in keyed.changed_fields(src, d1, d2).collect()]
    assert got == [("v", "a", "c")]
