"""Property tests: the Spark operators against a plain Python statement of the rules."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators import diff, history, typed
from tidemark.sources.tables import BackupSource

ALPHABET = st.sampled_from(["a", "A", "a ", "", "^", "a^b", '"q', "é", "漢", "x|1", "x|2", "-|system|heartbeat||"])
BAG = st.lists(ALPHABET, max_size=12)
DAYS = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(4)]
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _src(spark, bags, tables=("t",)):
    rows, files = [], []
    for day, per_table in bags.items():
        for table, lines in per_table.items():
            files.append((f"{day:%Y%m%d}/s/{table}/p", f"{day:%Y%m%d}", "s", table, "p", 1, dt.datetime(2024, 2, 1)))
            rows += [(day, "s", table, "p", x) for x in lines]
    lines = spark.createDataFrame(rows, "snapshot_date date, schema_name string, table_name string, "
                                        "file_name string, line string")
    listing = spark.createDataFrame(files, "file_path string, dump_dir string, schema_name string, "
                                           "table_name string, file_name string, size_bytes bigint, "
                                           "modified_at timestamp_ntz")
    return BackupSource(lines, listing)


def model_delta(prev, curr):
    seen = set(prev)
    return Counter(x for x in curr if x not in seen)


@SETTINGS
@given(prev=BAG, curr=BAG)
def test_diff_equals_membership_filter(spark, prev, curr):
    src = _src(spark, {DAYS[0]: {"t": prev}, DAYS[1]: {"t": curr}})
    want = model_delta(prev, curr)
    assert Counter(r.line for r in diff.snapshot_diff(src, DAYS[0], DAYS[1]).collect()) == want
    assert Counter(r.line for r in diff.snapshot_diff_hashed(src, DAYS[0], DAYS[1]).collect()) == want
    shuffled = BackupSource(src.lines.repartition(3), src.files)
    assert Counter(r.line for r in diff.snapshot_diff(shuffled, DAYS[0], DAYS[1]).collect()) == want
    [count] = diff.delta_count(src, DAYS[0], DAYS[1]).collect()
    assert (count.rows_written, count.distinct_new) == (sum(want.values()), len(want))


@SETTINGS
@given(lines=BAG)
def test_diff_laws(spark, lines):
    src = _src(spark, {DAYS[0]: {"t": []}, DAYS[1]: {"t": lines}})
    assert diff.snapshot_diff(src, DAYS[1], DAYS[1]).count() == 0
    assert Counter(r.line for r in diff.snapshot_diff(src, DAYS[0], DAYS[1]).collect()) == Counter(lines)


@SETTINGS
@given(days=st.lists(st.one_of(st.none(), BAG), min_size=4, max_size=4))
def test_daily_deltas_against_model(spark, days):
    # None is a day without any backup; [] is an existing, empty backup.
    bags = {DAYS[i]: {"t": b} for i, b in enumerate(days) if b is not None}
    src = _src(spark, bags)
    got = Counter((r.snapshot_date, r.line) for r in history.daily_deltas(src, DAYS[0], DAYS[-1]).collect())
    want = Counter()
    for i in range(1, 4):
        if days[i] is not None and days[i - 1] is not None:
            for x, n in model_delta(days[i - 1], days[i]).items():
                want[(DAYS[i], x)] += n
    assert got == want


MEMBER_DDL = ("snapshot_date date, member_id bigint, handle string, score double, seen timestamp_ntz, "
              "tags array<string>, address struct<city:string,zip:string>")
VALUE = st.tuples(
    st.sampled_from([1, 2]),
    st.sampled_from(["a", "A", "a ", "", None]),
    st.sampled_from([0.0, -0.0, float("nan"), 1.5, None]),
    st.sampled_from([dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 0, 0, 0, 1), None]),
    st.sampled_from([["x"], ["x", "y"], ["y", "x"], [], None]),
    st.sampled_from([("c", None), (None, None), None]),
)


def _canon(v):
    if isinstance(v, float):
        return "nan" if v != v else (0.0 if v == 0 else v)
    if isinstance(v, list):
        return ("list", tuple(_canon(x) for x in v))
    if isinstance(v, tuple):  # a struct, given as a tuple or read back as a Row
        return ("struct", tuple(_canon(x) for x in v))
    return v


@SETTINGS
@given(prev=st.lists(VALUE, max_size=8), curr=st.lists(VALUE, max_size=8))
def test_typed_diff_equals_model(spark, prev, curr):
    rows = [(DAYS[0], *v) for v in prev] + [(DAYS[1], *v) for v in curr]
    df = spark.createDataFrame(rows, MEMBER_DDL)
    got = Counter(tuple(_canon(r[c]) for c in df.columns[1:]) for r in typed.typed_pair_diff(df, DAYS[0],
                                                                                              DAYS[1]).collect())
    seen = {tuple(_canon(x) for x in v) for v in prev}
    want = Counter(k for k in (tuple(_canon(x) for x in v) for v in curr) if k not in seen)
    assert got == want


def test_four_days_with_an_empty_backup(spark):
    src = _src(spark, {DAYS[0]: {"t": ["a"]}, DAYS[1]: {"t": ["a", "b"]}, DAYS[2]: {"t": []}, DAYS[3]: {"t": ["a"]}})
    got = sorted((r.snapshot_date, r.line) for r in history.daily_deltas(src, DAYS[0], DAYS[-1]).collect())
    assert got == [(DAYS[1], "b"), (DAYS[3], "a")]
