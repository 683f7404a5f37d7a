import datetime as dt
import glob
import gzip
import os

import pytest
from tidemark.plans import publish
from tidemark.sources.tables import BackupSource

PAIR = {"prev": "2024-05-14", "curr": "2024-05-15"}
P, C = dt.date(2024, 5, 14), dt.date(2024, 5, 15)


def _local(path: str) -> str:
    return path.replace("file:", "", 1) if path.startswith("file:") else path


def _made_up_source(spark, days, tables):
    """Backups made up for the test: on day n, each table has the lines 0 to n."""
    lines = [(d, "made", t, f, x) for n, d in enumerate(days) for t in tables
             for f, x in [("_HEADER_000", "id"), *(("part-0", f"{t}|{k}") for k in range(n + 1))]]
    files = [(f"{d:%Y%m%d}/made/{t}/{f}", f"{d:%Y%m%d}", "made", t, f, 10, dt.datetime(2024, 1, 1)) for d in days for t in tables
             for f in ("_HEADER_000", "part-0")]
    return BackupSource(
        spark.createDataFrame(lines, "snapshot_date date, schema_name string, table_name string, file_name string, line string"),
        spark.createDataFrame(files, "file_path string, dump_dir string, schema_name string, table_name string, file_name string, "
                                     "size_bytes long, modified_at timestamp_ntz"),
    )


def test_a_delta_that_text_cannot_carry_leaves_the_others_together(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(publish, "publish_one", lambda *a, **k: pytest.fail("a Spark write for a single delta"))
    counts = spark.createDataFrame([(0, "good", 2), (1, "bad\nline", 1), (2, "fine", 1)], "pair_id long, line string, copies long")
    stored = publish.store_counts(counts, f"{scratch_dir}/counts")
    assert not glob.glob(f"{scratch_dir}/counts/*=*")  # no folder for each delta
    day = dt.date(2024, 5, 2)
    pubs = [publish.Publication(i, "made", f"t{i}", day, day, b"h\n", [("primary", f"{scratch_dir}/out/{i}")], n, 1, 10)
            for i, n in enumerate((2, 1, 1))]
    publish.publish_all(spark, stored, pubs, stage=f"{scratch_dir}/stage")
    assert [p.error for p in pubs] == [None, f"publish failed: {publish.UNWRITABLE}", None]
    assert [os.path.exists(f"{scratch_dir}/out/{i}/_SUCCESS") for i in range(3)] == [True, False, True]
