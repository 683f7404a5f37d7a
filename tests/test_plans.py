"""Physical-plan checks: built-in expressions only, no all-pairs joins, narrow index reads."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from tidemark.operators.diff import pair_deltas_from_index, pair_deltas_from_lines
from tidemark.plans import deltas, index_store, members, reports, stored
from tidemark.plans.index_store import IndexStore
from tidemark.sources.tables import BackupSource, read_backup_tables

P, C = dt.date(2024, 5, 9), dt.date(2024, 5, 12)
F0, L0 = dt.date(2024, 5, 1), dt.date(2024, 5, 21)

LAZY = {
    "snapshot_diff": lambda s, d: deltas.run_snapshot_diff(s, d, P, C),
    "snapshot_diff_hashed": lambda s, d: deltas.run_snapshot_diff_hashed(s, d, P, C),
    "rows_for_fingerprints": lambda s, d: deltas.run_rows_for_fingerprints(s, d, P, C),
    "delta_count": lambda s, d: deltas.run_delta_count(s, d, P, C),
    "key_projection": deltas.run_key_projection,
    "daily_deltas": lambda s, d: reports.run_daily_deltas(s, d, F0, L0),
    "snapshot_equal": lambda s, d: reports.run_snapshot_equal(s, d, F0, L0),
    "top_changing_tables": lambda s, d: reports.run_top_changing_tables(s, d, F0, L0),
    "record_lifespan": reports.run_record_lifespan,
    "never_seen_before": reports.run_never_seen_before,
    "missing_snapshots": lambda s, d: reports.run_missing_snapshots(s, d, F0, L0),
    "index_content_check": reports.run_index_content_check,
    "fingerprint_collisions": reports.run_fingerprint_collisions,
    "approx_delta_count": lambda s, d: reports.run_approx_delta_count(s, d, P, C),
    "typed_daily_deltas": lambda s, d: members.run_typed_daily_deltas(s, d, F0, L0),
    "typed_keyed_changes": lambda s, d: members.run_typed_keyed_changes(s, d, F0, L0),
    "keyed_change_classes": lambda s, d: stored.run_keyed_change_classes(s, d, F0, L0),
    "changed_fields": lambda s, d: stored.run_changed_fields(s, d, F0, L0),
}

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(LAZY))
def test_plan_is_jvm_only_without_all_pairs_joins(spark, name):
    plan = _plan(LAZY[name](spark, sf_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, (name, op)


def test_earlier_index_is_read_as_fingerprints_only(spark, scratch_dir):
    src = read_backup_tables(spark, sf_dir("sf0.001"))
    store = IndexStore(spark, f"{scratch_dir}/index")
    store.ensure(src)
    pairs = spark.createDataFrame([(0, "core", "audit_log", P, C)],
                                  "pair_id bigint, schema_name string, table_name string, prev_date date, "
                                  "curr_date date")
    backups = pairs.select("schema_name", "table_name", F.col("prev_date").alias("snapshot_date")).unionByName(
        pairs.select("schema_name", "table_name", F.col("curr_date").alias("snapshot_date")))
    plan = _plan(pair_deltas_from_index(store.read(backups), pairs))
    read = [s for s in plan.split("ReadSchema: ")[1:] if "fingerprint" in s]
    # The later backup is read with its lines; the earlier one only as fingerprints.
    assert any(s.startswith("struct<fingerprint:string>") for s in read), read
    assert any(s.startswith("struct<fingerprint:string,line:string,copies:bigint") for s in read), read


def test_backup_named_by_many_pairs_is_shuffled_once(spark):
    """Made-up index of three days; the last one is compared with both others, and with itself."""
    days = [dt.date(2024, 1, d) for d in (1, 2, 3)]
    held = {"a": [0, 2], "b": [1, 2], "c": [2], "d": [0, 1, 2], "e": [0]}
    index = spark.createDataFrame(
        [("s", "t", days[i], f"f{x}", x, i + 1) for x, there in held.items() for i in there],
        "schema_name string, table_name string, snapshot_date date, fingerprint string, line string, copies bigint")
    asked = [(0, 2), (1, 2), (2, 2), (1, 0), (0, 2)]
    pairs = spark.createDataFrame([(i, "s", "t", days[p], days[c]) for i, (p, c) in enumerate(asked)],
                                  "pair_id bigint, schema_name string, table_name string, prev_date date, curr_date date")
    deltas = pair_deltas_from_index(index, pairs)
    assert "hashpartitioning(pair_id" not in _plan(deltas)
    got = sorted((r.pair_id, r.line, r.copies) for r in deltas.collect())
    assert got == sorted((i, x, c + 1) for i, (p, c) in enumerate(asked) for x, there in held.items() if c in there and p not in there)


def test_comparison_has_more_tasks_for_more_lines(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(index_store, "LINES_PER_TASK", 10)
    store = IndexStore(spark, f"{scratch_dir}/index")
    built = store.ensure(read_backup_tables(spark, sf_dir("sf0.001")), days=[P, C])
    lines = built.agg(F.sum("distinct_lines")).first()[0]
    tasks = store.comparison_tasks(built)
    assert tasks == -(-lines // 10) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = built.filter(F.col("snapshot_date") == C).select(
        F.xxhash64("schema_name", "table_name").alias("pair_id"), "schema_name", "table_name", F.lit(P).alias("prev_date"),
        F.lit(C).alias("curr_date"))
    plan = _plan(pair_deltas_from_index(store.read(), pairs, tasks))
    # Each side is shuffled once, into that many parts.
    assert [part.split("), ")[0].split(", ")[-1] for part in plan.split("Exchange hashpartitioning(")[1:]].count(str(tasks)) == 2


def test_deltas_from_lines_count_repeats_before_the_only_shuffle(spark):
    """Made-up backups of two days, compared both ways and with themselves."""
    rows = [(P, "a"), (P, "a"), (P, "b"), (P, ""), (C, "a"), (C, "c"), (C, "c"), (C, None), (C, "")]
    lines = spark.createDataFrame([(day, "s", "t", "part-0", line) for day, line in rows],
                                  "snapshot_date date, schema_name string, table_name string, file_name string, line string")
    pairs = spark.createDataFrame([(0, "s", "t", P, C), (1, "s", "t", C, P), (2, "s", "t", C, C), (3, "s", "none", P, C)],
                                  "pair_id bigint, schema_name string, table_name string, prev_date date, curr_date date")
    deltas = pair_deltas_from_lines(BackupSource(lines, files=lines), pairs)
    assert _plan(deltas).count("Exchange hashpartitioning") == 1
    assert {(r.pair_id, r.line, r.copies) for r in deltas.collect()} == {(0, "c", 2), (0, None, 1), (1, "b", 1)}


def test_hot_fingerprint_in_typed_diff_is_split_across_tasks(spark):
    from tidemark.operators import typed

    small = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
    }
    saved = {k: spark.conf.get(k, None) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
        hot = F.col("id") < 150_000
        # Three quarters of the later export are one and the same row.
        rows = spark.range(200_000).select(
            F.when(hot | (F.col("id") % 2 == 1), F.lit(d2)).otherwise(F.lit(d1)).alias("snapshot_date"),
            F.when(hot, F.lit(1)).otherwise(F.col("id")).alias("member_id"),
            F.when(hot, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("handle"),
        )
        df = typed.typed_pair_diff(rows, d1, d2)
        assert len(df.collect()) == 175_000
        assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
