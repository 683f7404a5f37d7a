"""Jobs over customer and invoice records: masking, erasure and totals."""

import datetime as dt
import glob
import hashlib
from decimal import Decimal

import pytest

from tests.conftest import sf_dir
from tests.oracle import assert_matches_sql
from tidemark.plans import erasure, masking, totals
from tidemark.sources.tables import BackupSource

FIRST, LAST = dt.date(2024, 5, 1), dt.date(2024, 5, 21)
SPAN = {"first": FIRST, "last": LAST}
DAYS = [dt.date(2024, 1, d) for d in (1, 2, 3, 4)]


def backups(spark, table, content):
    """Made-up backups: for each day, its header and its lines."""
    rows = [(d, "s", table, f, x) for d, (header, lines) in content.items()
            for f, x in [("_HEADER_000", header), *(("part-0", line) for line in lines)]]
    files = [(f"{d:%Y%m%d}/s/{table}/{f}", f"{d:%Y%m%d}", "s", table, f, 1, dt.datetime(2024, 1, 9)) for d in content for f in ("part-0", "_HEADER_000")]
    return BackupSource(
        spark.createDataFrame(rows, "snapshot_date date, schema_name string, table_name string, file_name string, line string"),
        spark.createDataFrame(files, "file_path string, dump_dir string, schema_name string, table_name string, file_name string, "
                                     "size_bytes long, modified_at timestamp_ntz"),
    )


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_masked_deltas_match_result_sql(spark, sf):
    d = sf_dir(sf)
    sql = masking.MASKED_DELTA_SQL.format(secret="salt", **SPAN)
    assert assert_matches_sql(masking.run_masked_delta(spark, d, FIRST, LAST, "salt"), d, sql)


def test_masked_deltas_hold_back_lines_that_do_not_fit(spark, scratch_dir):
    """Made-up customers; one line has a field too many, and one day's header names no e-mail address."""
    src = backups(spark, "people", {
        DAYS[0]: ("id|name|email", ["1|Ann|a@x"]),
        DAYS[1]: ("email|id|name", ["a@x|1|Ann", "|2|Ann", "|2|Ann", "b@x|3|Bob|Ann"]),
        DAYS[2]: ("id|name", ["9|Zoe"]),
    })
    out, held = f"{scratch_dir}/out", f"{scratch_dir}/held"
    for _ in range(2):
        got = masking.publish_masked_deltas(spark, src, "people", ["name", "email"], "k", DAYS[0], DAYS[2], out, held).collect()
        ann, mail = (hashlib.sha256(f"k{x}".encode()).hexdigest() for x in ("Ann", "a@x"))
        assert sorted(r.line for r in got) == sorted([f"{mail}|1|{ann}", f"|2|{ann}", f"|2|{ann}"])
    assert [r.line for r in spark.read.parquet(held).collect()] == ["b@x|3|Bob|Ann"]
    assert open(f"{out}/20240102T/s/people/_SUCCESS").read() == "2\n"
    assert open(f"{out}/20240102T/s/people/_HEADER_000").read() == "email|id|name\n"


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_invoice_totals_match_result_sql(spark, sf):
    d = sf_dir(sf)
    sql = totals.INVOICE_TOTALS_REFRESH_SQL.format(**SPAN)
    assert assert_matches_sql(totals.run_invoice_totals_refresh(spark, d, FIRST, LAST), d, sql)


def test_invoice_totals_follow_updates_and_deletions(spark, scratch_dir):
    """Made-up invoices: one is updated, one deleted, one has two lines; a day in between is loaded last."""
    src = backups(spark, "invoices", {
        DAYS[0]: ("id|amount|currency", ["1|1.00|EUR", "2|2.00|EUR", "3|9.99|", "4|1.5|EUR"]),
        DAYS[1]: ("id|amount|currency", ["1|5.00|EUR", "2|2.00|EUR", "3|9.99|"]),
        DAYS[2]: ("currency|id|amount", ["EUR|2|2.00", "EUR|2|3.00", "USD|3|9.99"]),
        DAYS[3]: ("currency|id|amount", []),
    })
    expected = {
        (DAYS[0], "EUR"): (2, "3.00"), (DAYS[0], ""): (1, "9.99"), (DAYS[1], "EUR"): (2, "7.00"), (DAYS[1], ""): (1, "9.99"),
        (DAYS[2], "EUR"): (1, "2.00"), (DAYS[2], "USD"): (1, "9.99"),
    }
    store = totals.InvoiceTotals(spark, f"{scratch_dir}/totals")
    for days in ([DAYS[0], DAYS[2]], DAYS[:3], DAYS[:2], DAYS):
        store.load(src.on_days(days))
    got = {(r.snapshot_date, r.currency): (r.invoices, r.total) for r in store.read().collect()}
    assert got == {key: (n, Decimal(total)) for key, (n, total) in expected.items()}
    assert store._read("days", store.DAYS).count() == 4


def test_erased_records_leave_no_copy(spark, scratch_dir):
    """Made-up customers in three files; the second request meets files that the first one cleaned."""
    rows = [("20240101", "s", "people", f, x) for f, lines in {
        "part-0": ["1|Ann", "1|Ann", "2|Bob", "", ""], ".part-1.inprogress": ["1|An"], "part-2": ["3|Cid", "12|Dan", "1"], "_HEADER_000": ["1|name"],
    }.items() for x in lines] + [("20240101H", "s", "people", "part-0", "1|Ann^77"), ("20240101", "s", "other", "part-0", "1|Ann")]
    lines = spark.createDataFrame(rows, "dump_dir string, schema_name string, table_name string, file_name string, line string")
    cleaned = erasure.CleanedFiles(spark, f"{scratch_dir}/cleaned")

    def erase(*ids):
        asked = spark.createDataFrame([("s", i) for i in ids], "schema_name string, id string")
        return {(r.dump_dir, r.file_name): (r.removed, r.kept) for r in cleaned.erase(lines, asked, "people").collect()}

    assert erase("1") == {("20240101", "part-0"): (2, 3), ("20240101", ".part-1.inprogress"): (1, 0), ("20240101H", "part-0"): (1, 0)}
    assert erase("1") == {}
    assert erase("1", "2") == {("20240101", "part-0"): (1, 2)}
    left = sorted((r.table_name, r.line) for r in cleaned.current(lines).collect())
    assert left == [("other", "1|Ann"), ("people", ""), ("people", ""), ("people", "1"), ("people", "12|Dan"), ("people", "1|name"), ("people", "3|Cid")]
    assert not cleaned.stored().filter("line LIKE '%Bob%' OR line LIKE '%An%'").count()


def test_many_cleaned_files_are_written_by_many_tasks(spark, scratch_dir):
    """Made-up customers in 40 files."""
    rows = [("20240101", "s", "people", f"part-{i}", x) for i in range(40) for x in ("1|Ann", f"2{i}|Bob")]
    lines = spark.createDataFrame(rows, "dump_dir string, schema_name string, table_name string, file_name string, line string")
    cleaned = erasure.CleanedFiles(spark, f"{scratch_dir}/cleaned")
    asked = spark.createDataFrame([("s", "1")], "schema_name string, id string")
    assert [(r.removed, r.kept) for r in cleaned.erase(lines, asked, "people").collect()] == [(1, 1)] * 40
    written = [path.rsplit("/", 1)[1] for path in glob.glob(f"{scratch_dir}/cleaned/*/*/*/*/part-*.parquet")]
    assert len(written) == 40 and len({name.split("-")[1] for name in written}) > 1
