"""Jobs that keep, compare or publish whole backups in other forms than the daily text delta."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from tests.oracle import bag
from tidemark.operators.layout import layout_change_delta
from tidemark.plans import archive, exports, stored
from tidemark.session import run_folder
from tidemark.sources.tables import BackupSource, read_backup_tables

FIRST, LAST = dt.date(2024, 5, 1), dt.date(2024, 5, 21)


def test_archive_grows_by_what_changed(spark, scratch_dir):
    src = read_backup_tables(spark, sf_dir("sf0.001"))
    kept = archive.BackupArchive(spark, f"{scratch_dir}/archive")
    labels = [f"202405{d:02}" for d in range(1, 8)]
    days = [dt.datetime.strptime(x, "%Y%m%d").date() for x in labels]
    kept.add(src.on_days(days[:4]))
    kept.add(src.on_days(days[2:]))  # two of these days are archived already
    assert kept.add(src.on_days(days)).isEmpty()
    lines = src.lines.filter(~F.col("file_name").startswith("_") & ~F.col("file_name").startswith("."))
    key = ["schema_name", "table_name", "snapshot_date", "line"]
    for day in (days[0], days[4], days[6]):
        whole = lines.filter(F.col("snapshot_date") == F.lit(day)).groupBy(key).count()
        assert bag(kept.restore(day).collect()) == bag(whole.collect())
    assert 0 < kept._changes().count() < lines.filter(F.col("snapshot_date").isin(days)).select(key).distinct().count() / 2
    other = archive.BackupArchive(spark, f"{scratch_dir}/late")
    other.add(src.on_days(days[3:4]))
    with pytest.raises(archive.ArchiveOrderError):
        other.add(src.on_days(days[:1]))


def test_moved_and_broken_fields(spark):
    """Made-up lines: a field is added in front, others swap; lines with too many fields equal nothing."""
    day, old = dt.date(2024, 1, 2), dt.date(2024, 1, 1)
    lines = {
        (old, "_HEADER_000"): ["id|name|town"], (day, "_HEADER_000"): ["new|town|id|name"],
        (old, "part-0"): ["1|Ann|Rome", "2|Bob|Oslo", "3|Cid|Bern|x"],
        (day, "part-0"): ["-|Rome|1|Ann", "-|Oslo|2|Rob", "-|Oslo|2|Rob", "-|Bern|3|Cid|x", "+|Rome|1|Ann"],
    }
    rows = [(d, "s", "t", f, x) for (d, f), values in lines.items() for x in values]
    df = spark.createDataFrame(rows, "snapshot_date date, schema_name string, table_name string, file_name string, line string")
    assert sorted(r.line for r in layout_change_delta(df).collect()) == ["-|Bern|3|Cid|x", "-|Oslo|2|Rob", "-|Oslo|2|Rob"]


def test_corrected_replica_equals_the_backup(spark):
    src, work = read_backup_tables(spark, sf_dir("sf0.001")), run_folder(spark, "replica-test")
    replica = stored.current_state_merge(spark, src, FIRST, LAST, f"{work}/state")
    assert stored.reconcile_replica(spark, src, replica, LAST, work).count() > 0
    corrected = spark.read.parquet(f"{work}/corrected")
    assert stored.reconcile_replica(spark, src, corrected, LAST, f"{work}/again").count() == 0


def test_published_parquet_has_header_and_marker(spark, scratch_dir):
    """Made-up records with line breaks and nulls; a second run replaces the first."""
    rows = [(d, "s", "t", i, line) for d, records in (
        (dt.date(2024, 1, 1), [(1, "a\nb"), (2, None)]), (dt.date(2024, 1, 2), [(1, "a\r\nb"), (1, "a\r\nb"), (2, None), (3, "")])
    ) for i, line in records]
    df = spark.createDataFrame(rows, "snapshot_date date, schema_name string, table_name string, record_id long, line string")
    headers = spark.createDataFrame([("s", "t", b"id|na\xc2\x85me\r\n")], "schema_name string, table_name string, content binary")
    for run in range(2):
        found = exports.publish_export_deltas(spark, df, headers, "20240101", "20240102", f"{scratch_dir}/out", f"{scratch_dir}/{run}")
        assert sorted((r.record_id, r.line) for r in found.collect()) == [(1, "a\r\nb"), (1, "a\r\nb"), (3, "")]
    folder = f"{scratch_dir}/out/20240102T/s/t"
    assert open(f"{folder}/_HEADER_000", "rb").read() == b"id|na\xc2\x85me\r\n"
    assert open(f"{folder}/_SUCCESS").read() == "2\n"
