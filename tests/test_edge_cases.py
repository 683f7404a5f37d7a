"""Hand-built backups covering the delta rules on odd records, read from real text files."""

import datetime as dt
import glob
import gzip
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.oracle import bag
from tidemark.functions.fingerprint import line_fingerprint
from tidemark.functions.packing import pack, packed_record
from tidemark.operators import diff, typed
from tidemark.operators import bag as bag_ops
from tidemark.operators.bag import count_copies
from tidemark.operators.index import index_quarantine, index_scan, unpack
from tidemark.plans import publish
from tidemark.sources.dumps import dump_dir, read_hashed_dumps
from tidemark.sources.tables import BackupSource

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def _write(path, lines, gz=False, raw=None):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = raw if raw is not None else "".join(x + "\n" for x in lines).encode("utf-8")
    with (gzip.open(path, "wb") if gz else open(path, "wb")) as f:
        f.write(data)


def _source(spark, prev_lines, curr_lines):
    rows = [(D1, "s", "t", "part-0", x) for x in prev_lines] + [(D2, "s", "t", "part-0", x) for x in curr_lines]
    lines = spark.createDataFrame(rows, "snapshot_date date, schema_name string, table_name string, "
                                        "file_name string, line string")
    files = spark.createDataFrame(
        [(f"{d:%Y%m%d}/s/t/part-0", f"{d:%Y%m%d}", "s", "t", "part-0", 10, dt.datetime(2024, 1, 3))
         for d in (D1, D2)],
        "file_path string, dump_dir string, schema_name string, table_name string, file_name string, "
        "size_bytes bigint, modified_at timestamp_ntz",
    )
    return BackupSource(lines, files)


CASES = [
    ("append", ["a"], ["a", "b"], ["b"], 1),
    ("delete only", ["a", "b"], ["a"], [], 0),
    ("update same size", ["1:x"], ["1:y"], ["1:y"], 1),
    ("duplicates", ["a", "c"], ["a", "b", "b", "c", "c"], ["b", "b"], 1),
    ("reordered", ["a", "b"], ["b", "a"], [], 0),
    ("case and spaces", ["a"], ["A", "a "], ["A", "a "], 2),
    ("empty prev", [], ["a", "a"], ["a", "a"], 1),
    ("empty curr", ["a"], [], [], 0),
    ("carets", ["a^b"], ["a^b", "a^c", "x^7", "^"], ["a^c", "x^7", "^"], 3),
    ("quotes", ["q"], ['"q"', '"open'], ['"q"', '"open'], 2),
    ("empty line", ["a"], ["a", ""], [""], 1),
    ("unicode", ["e"], ["e", "é", "漢"], ["é", "漢"], 2),
]


@pytest.mark.parametrize("name,prev,curr,delta,count", CASES, ids=[c[0] for c in CASES])
def test_record_semantics(spark, name, prev, curr, delta, count):
    src = _source(spark, prev, curr)
    for f in (diff.snapshot_diff, diff.snapshot_diff_hashed):
        got = [r.line for r in f(src, D1, D2).collect()]
        assert bag(got) == bag(delta), f.__name__
    counts = diff.delta_count(src, D1, D2).collect()
    assert [(r.rows_written, r.distinct_new) for r in counts] == [(len(delta), count)]
    assert diff.snapshot_diff(src, D2, D2).count() == 0


def test_hot_line_is_expanded_across_tasks(spark):
    # One line with far more copies than a chunk holds must come back exactly.

    df = spark.createDataFrame([("hot", 200_003), ("cold", 2)], "line string, copies bigint")
    out = bag_ops.expand_copies(df, chunk_rows=1000)
    assert out.groupBy("line").count().orderBy("line").collect() == [("cold", 2), ("hot", 200_003)]
    assert out.rdd.getNumPartitions() > 1


MEMBER = T.StructType([
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("a", T.StringType()),
    T.StructField("b", T.StringType()),
    T.StructField("t", T.TimestampNTZType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("v", T.ArrayType(T.StringType())),
    T.StructField("m", T.MapType(T.StringType(), T.IntegerType())),
    T.StructField("s", T.StructType([T.StructField("p", T.StringType()), T.StructField("q", T.StringType())])),
])
TS = dt.datetime(2024, 1, 1, 12, 0, 0, 1)


def _row(**kw):
    base = dict(snapshot_date=D1, a="a", b="b", t=TS, x=1.0, v=["a"], m={"k": 1}, s=None)
    base.update(kw)
    return tuple(base[f.name] for f in MEMBER.fields)


DIFFER = [
    ({"a": "a", "b": None}, {"a": None, "b": "a"}),
    ({"a": "ab", "b": "c"}, {"a": "a", "b": "bc"}),
    ({"a": ""}, {"a": None}),
    ({"t": TS}, {"t": TS + dt.timedelta(microseconds=1)}),
    ({"v": ["a, b"]}, {"v": ["a", "b"]}),
    ({"v": []}, {"v": None}),
    ({"s": None}, {"s": (None, None)}),
]
MATCH = [
    ({k: None for k in "abtxvms"}, {k: None for k in "abtxvms"}),
    ({"x": float("nan")}, {"x": float("nan")}),
    ({"x": 0.0}, {"x": -0.0}),
    ({"m": {"k": 1, "j": 2}}, {"m": {"j": 2, "k": 1}}),
    ({"s": (None, None)}, {"s": (None, None)}),
]


@pytest.mark.parametrize("left,right,equal", [(a, b, False) for a, b in DIFFER] + [(a, b, True) for a, b in MATCH])
def test_typed_equality_rules(spark, left, right, equal):
    df = spark.createDataFrame([_row(**left), _row(**right)], MEMBER)
    fps = [r.fingerprint for r in typed.with_fingerprint(df).collect()]
    assert (fps[0] == fps[1]) == equal
    reordered = df.select(*reversed(df.columns))
    assert [r.fingerprint for r in typed.with_fingerprint(reordered).collect()] == fps


def test_text_sink_refuses_line_breaks(spark, scratch_dir):
    # Made up for the test: a record with an embedded line break.
    counts = spark.createDataFrame([("a\nb", 1)], "line string, copies bigint")
    with pytest.raises(Exception, match="line break"):
        publish.write_text(publish.text_lines(counts), f"{scratch_dir}/bad")


def test_unpack_inverts_pack(spark):
    lines = ["a^b", "^", "", "x^7", '"q', "漢^^"]
    df = spark.createDataFrame([(x,) for x in lines], "line string").withColumn("packed", pack("line", F.lit("ff")))
    assert [r[0] for r in df.select(packed_record("packed")).collect()] == lines


def test_packed_index_round_trip_through_text_files(spark, scratch_dir):
    lines = ["a^b", "^", "x^7", '"q', "é", "plain", "plain"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    index = count_copies(df, ["line"]).withColumn("fingerprint", line_fingerprint("line"))
    root = f"{scratch_dir}/in"
    publish.write_packed_index(index, dump_dir(root, D2, "s", "t"))
    packed = read_hashed_dumps(spark, root, [D1, D2], [("s", "t")])
    back = unpack(packed)
    assert bag(r.row for r in back.collect()) == bag(lines)
    assert all(r.tail == r.fp for r in back.withColumn("fp", line_fingerprint("row")).collect())
    assert {r.dump_dir for r in packed.collect()} == {"20240102H"}
    # The SHA-256 tail is not a 64-bit decimal, so the old reader would set every line aside.
    assert index_scan(packed).count() == 0 and index_quarantine(packed).count() == len(lines)
