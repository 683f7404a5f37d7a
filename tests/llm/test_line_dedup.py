"""Line dedup against a brute-force version, while made-up documents come and go."""

import random

import numpy as np

from tidemark.llm.cuckoo import CuckooFilter
from tidemark.llm.line_dedup import LineIndex

WHITE = " \t\n\x0b\f\r"


def key(line):
    line = line.strip(WHITE)
    line = "".join(c.lower() if "A" <= c <= "Z" else c for c in line)
    return line if len(line) >= 10 else None


def clean_all(docs):
    first = {}
    for i in sorted(docs):
        for line in (docs[i] or "").split("\n"):
            first.setdefault(key(line), i)
    kept = {i: [x for x in (t or "").split("\n") if not key(x) or first[key(x)] == i] for i, t in docs.items()}
    return {i: ("\n".join(lines), (docs[i] or "").count("\n") + 1 - len(lines)) for i, lines in kept.items()}


def cleaned(index, spark, docs):
    rows = index.clean(frame(spark, docs)).select("doc_id", "lines.*").collect()
    assert len(rows) == len(docs)
    return {r["doc_id"]: (r["kept"], r["n_dropped"]) for r in rows}


def frame(spark, docs):
    return spark.createDataFrame(list(docs.items()), "doc_id long, text string")


def test_documents_come_and_go(spark, scratch_dir):
    dice = random.Random(3)
    lines = ["Subscribe to our letter", "  subscribe to our LETTER\t", "short", "", "ééééééééé", "éééééééééé", "ÉÉÉÉÉÉÉÉÉÉ", " padded line"]
    lines += [f"line number {i}" for i in range(30)]
    docs = {i: "\n".join(dice.choices(lines, k=dice.randint(0, 8))) for i in range(60)} | {60: None, 61: ""}
    index = LineIndex(spark, f"{scratch_dir}/index")
    there = {}
    for ids in ([*range(20, 40)], [*range(20), 60, 61], [*range(40, 60)]):
        index.insert(frame(spark, {i: docs[i] for i in ids}))
        there |= {i: docs[i] for i in ids}
        assert cleaned(index, spark, there) == clean_all(there)
    gone = [0, 1, 2, 3, 20, 21, 45, 60]
    index.delete(frame(spark, {i: docs[i] for i in gone}))
    there = {i: t for i, t in there.items() if i not in gone}
    index = LineIndex(spark, f"{scratch_dir}/index")  # another session goes on with the stored index
    assert cleaned(index, spark, there) == clean_all(there)
    index.insert(frame(spark, {i: docs[i] for i in gone}))
    assert cleaned(index, spark, docs) == clean_all(docs)


def test_odd_tables(spark, scratch_dir):
    index = LineIndex(spark, f"{scratch_dir}/index")
    index.insert(frame(spark, {}))
    assert cleaned(index, spark, {}) == {}
    # A repeated row is the same document; a null id comes after all others.
    rows = [(1, "the same line"), (1, "the same line"), (2, "the same line\nx"), (None, "the same line")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS a", "'x' AS id", "'y' AS first")
    index.insert(docs)
    kept = index.clean(docs)
    assert kept.columns == ["doc_id", "text", "a", "id", "first", "lines"]
    assert sorted((r["doc_id"] or 9, r["lines"]["kept"]) for r in kept.collect()) == [
        (1, "the same line"), (1, "the same line"), (2, "x"), (9, ""),
    ]


def test_filter_keeps_its_members_through_growth_and_deletion():
    entries = np.random.default_rng(1).integers(0, 2**64, 30_000, np.uint64)
    members = CuckooFilter.for_entries(5_000)
    for part in np.split(entries, 6):
        members.insert(part)
    members = CuckooFilter.from_bytes(len(members.tags), members.to_bytes())
    assert members.contains(entries).all()
    members.delete(entries[:20_000])
    assert members.contains(entries[20_000:]).all()
    assert members.contains(entries[:20_000]).mean() < 0.01
    members.delete(entries[20_000:])
    assert not members.tags.any()
