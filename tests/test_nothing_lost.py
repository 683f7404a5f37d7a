"""Rows, tables and requests that a job must not lose, on small inputs built for each case."""

import datetime as dt
import gzip
import glob

import pytest
from tidemark.operators import keyed
from tidemark.plans import members
from tidemark.sources.tables import BackupSource

D = [dt.date(2024, 1, n) for n in (1, 2, 3)]
LINES = "snapshot_date date, schema_name string, table_name string, file_name string, line string"
FILES = (
    "file_path string, dump_dir string, schema_name string, table_name string, file_name string, size_bytes bigint, "
    "modified_at timestamp_ntz"
)


def backups(spark, rows, unlisted=()):
    """``rows``: (day, table, line). Every backup has a header; backups in ``unlisted`` are missing from the listing."""
    lines = [(d, "core", t, "part-0", line) for d, t, line in rows]
    lines += [(d, "core", t, "_HEADER_000", "id|v") for d, t in {(d, t) for d, t, _ in rows}]
    listed = {(d, t, f) for d, _, t, f, _ in lines if (d, t) not in unlisted}
    files = [
        (f"{d:%Y%m%d}/core/{t}/{f}", f"{d:%Y%m%d}", "core", t, f, 10, dt.datetime.combine(d, dt.time(1))) for d, t, f in listed
    ]
    return BackupSource(spark.createDataFrame(lines, LINES), spark.createDataFrame(files, FILES))


def test_only_tenant_schemas_are_keyed(spark):
    rows = [(D[0], schema, "t", "part-0", "1|a") for schema in ("tenant_1", "tenants", "tenantless")]
    assert [r.schema_name for r in keyed.keyed_lines(spark.createDataFrame(rows, LINES)).collect()] == ["tenant_1"]


@pytest.mark.parametrize("listed", [100, 3])
def test_every_ambiguous_member_is_named(spark, listed):
    rows = [(D[0], i, v) for i in range(8) for v in ("a", "b")]
    df = spark.createDataFrame(rows, "snapshot_date date, member_id bigint, handle string")
    with pytest.raises(members.AmbiguousDayError) as error:
        members.check_one_version_per_day(df, listed=listed)
    text = str(error.value)
    if listed == 3:
        assert spark.read.parquet(text.rpartition(" in ")[2]).count() == 8
    else:
        assert all(f"member_id {i} on" in text for i in range(8))


def tenant_backups(spark, rows):
    """``rows``: (day, file, line) of one tenant table."""
    lines = [(d, "tenant_1", "t", f, line) for d, f, line in rows]
    files = [
        (f"{d:%Y%m%d}/tenant_1/t/{f}", f"{d:%Y%m%d}", "tenant_1", "t", f, 1, dt.datetime(2024, 1, 3))
        for d, f in {(d, f) for d, f, _ in rows}
    ]
    return BackupSource(spark.createDataFrame(lines, LINES), spark.createDataFrame(files, FILES))


@pytest.mark.parametrize("headers", [(), (0,), (0, 1)], ids=["no header", "header on the first day only", "both headers"])
def test_every_updated_id_names_its_fields(spark, headers):
    """Id 1 gains a line, 2 has a value past the header, 3 only swaps values between its two lines, 4 stays."""
    before = ["1|a|b", "2|a|b|c", "3|a|b", "3|c|d", "4|a|b"]
    after = ["1|a|b", "1|a|x", "2|a|b|z", "3|a|d", "3|c|b", "4|a|b"]
    rows = [(D[i], "p", line) for i, lines in enumerate((before, after)) for line in lines]
    rows += [(D[i], "_HEADER_000", "id|v|v") for i in headers]
    got = keyed.changed_fields(tenant_backups(spark, rows), D[0], D[1]).collect()
    second = "v#2" if headers else "#3"
    assert {(r.id, r.field, r.old_value, r.new_value) for r in got if r.field} == {("1", second, None, "x"), ("2", "#4", "c", "z")}
    assert [r.id for r in got if r.field is None] == ["3"] and len(got) == 3
