import datetime as dt
import hashlib

from pyspark.sql import functions as F

from tests.conftest import sf_dir
from tests.oracle import bag
from tidemark.plans.index_store import IndexStore
from tidemark.sources.tables import BackupSource, read_backup_tables

KEY = ("core", "audit_log", dt.date(2024, 5, 8))


def _one(src, key=KEY):
    s, t, d = key
    match = (F.col("schema_name") == s) & (F.col("table_name") == t)
    return BackupSource(src.lines.filter(match), src.files.filter(match))


def _actions(report):
    return {(r.schema_name, r.table_name, r.snapshot_date): r.action for r in report.collect()}


def test_replaced_backup_is_reindexed_and_only_the_new_build_is_read(spark, scratch_dir):
    src = _one(read_backup_tables(spark, sf_dir("sf0.01")))
    store = IndexStore(spark, f"{scratch_dir}/index")
    assert set(_actions(store.ensure(src)).values()) == {"built"}
    assert set(_actions(store.ensure(src)).values()) == {"reused"}
    # The backup of 2024-05-08 is replaced: one line more, and its file is rewritten later.
    day = F.col("snapshot_date") == F.lit(KEY[2])
    extra = src.lines.filter(day & ~F.col("file_name").startswith("_")).limit(1).withColumn(
        "line", F.lit("9|replaced"))
    replaced = BackupSource(
        src.lines.unionByName(extra),
        src.files.withColumn("modified_at", F.when((F.col("dump_dir") == "20240508") & ~F.col("file_name")
                                                   .startswith("_"), F.lit(dt.datetime(2026, 1, 1)))
                             .otherwise(F.col("modified_at"))),
    )
    actions = _actions(store.ensure(replaced))
    assert actions[KEY] == "built" and {a for k, a in actions.items() if k != KEY} == {"reused"}
    got = store.read(spark.createDataFrame([KEY], "schema_name string, table_name string, snapshot_date date"))
    want = replaced.lines.filter(day & ~F.col("file_name").startswith("_") & ~F.col("file_name").startswith("."))
    expanded = [r.line for r in got.collect() for _ in range(r.copies)]
    assert bag(expanded) == bag(r.line for r in want.collect())


def test_foreign_algorithm_and_interrupted_builds_are_not_trusted(spark, scratch_dir):
    src = _one(read_backup_tables(spark, sf_dir("sf0.01")))
    store = IndexStore(spark, f"{scratch_dir}/index")
    store.ensure(src)
    latest = store.manifest().filter(F.col("snapshot_date") == F.lit(KEY[2]))
    # Made up for the test: a newer manifest entry claiming another hash algorithm.
    latest.withColumn("algorithm", F.lit("xxh64")).withColumn(
        "built_at", F.col("built_at") + F.expr("INTERVAL 1 SECOND")).withColumn(
        "run_id", F.lit("other")).write.mode("append").parquet(store.manifest_path)
    assert _actions(store.ensure(src))[KEY] == "built"
    # Made up for the test: index rows of a build whose manifest entry was never written.
    torn = spark.createDataFrame([("x" * 64, "torn line", 1, "never-committed", *KEY)],
                                 "fingerprint string, line string, copies bigint, run_id string, "
                                 "schema_name string, table_name string, snapshot_date date")
    torn.write.mode("append").partitionBy("run_id", "schema_name", "table_name", "snapshot_date").parquet(store.data_path)
    lines = [r.line for r in store.read(spark.createDataFrame([KEY], "schema_name string, table_name string, "
                                                                     "snapshot_date date")).collect()]
    assert lines and "torn line" not in lines


def test_counted_lines_get_their_fingerprint_when_stored(spark, scratch_dir):
    """Made-up lines of one backup."""
    store = IndexStore(spark, f"{scratch_dir}/index")
    keys = "schema_name string, table_name string, snapshot_date date"
    listing = spark.createDataFrame([(*KEY, "1:2:3", dt.datetime(2024, 5, 8), 9)], f"{keys}, listing_digest string, newest_file timestamp_ntz, size bigint")
    store.add(spark.createDataFrame([(*KEY, "1|a", 2), (*KEY, "", 1)], f"{keys}, line string, copies bigint"), listing, "r1")
    assert {(r.line, r.copies, r.fingerprint) for r in store.read().collect()} == {
        (line, n, hashlib.sha256(line.encode()).hexdigest()) for line, n in (("1|a", 2), ("", 1))}


def test_small_backups_of_one_day_share_a_file(spark, scratch_dir):
    """Made-up backups of 30 tables on two days, one line each; one name begins with another's."""
    store = IndexStore(spark, f"{scratch_dir}/index")
    keys = "schema_name string, table_name string, snapshot_date date"
    backups = [("s", f"t{i}", dt.date(2024, 5, d)) for i in range(30) for d in (1, 2)]
    listing = spark.createDataFrame([(*b, "1:2:3", dt.datetime(2024, 5, 3), 9) for b in backups], f"{keys}, listing_digest string, newest_file timestamp_ntz, size bigint")
    store.add(spark.createDataFrame([(*b, f"{b[1]}/x|{b[2].day}", 2) for b in backups], f"{keys}, line string, copies bigint"), listing, "r1")
    assert len(spark.read.parquet(store.data_path).inputFiles()) == 2
    assert {(r.schema_name, r.table_name, r.snapshot_date, r.line) for r in store.read().collect()} == {(*b, f"{b[1]}/x|{b[2].day}") for b in backups}
    one = store.read(spark.createDataFrame([backups[3]], keys))
    assert [(r.table_name, r.line) for r in one.collect()] == [("t1", "t1/x|2")]
    assert {(r.line_count, r.distinct_lines) for r in store.manifest().collect()} == {(2, 1)}
