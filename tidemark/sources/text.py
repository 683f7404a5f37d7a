"""Read backups straight from a text input root.

Layout: ``<root>/<YYYYMMDD>/<schema>/<table>/`` holds one backup: any number of text
files, plain or compressed (Hadoop decompresses by extension, e.g. ``.gz``), plus a one-line
``_HEADER_000``. Lines are read with ``spark.read.text`` (distributed, one record per line);
Hadoop's hidden-file rule keeps ``_*`` and ``.*`` files out of the data. The file listing
and the one-line headers come from ``FileSystem`` metadata calls on the driver.
"""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.dates import day_label
from tidemark.sources import hadoop
from tidemark.sources.tables import BackupSource

HEADERS_SCHEMA = "snapshot_date date, schema_name string, table_name string, content binary"

LINES_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("schema_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("dump_dir", T.StringType()),
        T.StructField("schema_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampNTZType()),
    ]
)

HEADER_FILE = "_HEADER_000"


def path_name(encoded: Column) -> Column:
    """A folder or file name from Spark's percent-encoded ``_metadata.file_path``, decoded
    (a literal ``+`` stays a plus sign)."""
    return F.try_url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def backup_dir(root: str, day: _dt.date, schema: str, table: str) -> str:
    return f"{root.rstrip('/')}/{day_label(day)}/{schema}/{table}"


def _literal(name: str) -> str:
    """A name as part of a Hadoop glob pattern that matches nothing else."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", name)


def read_text_backups(
    spark: SparkSession,
    root: str,
    days: Iterable[_dt.date],
    tables: Iterable[tuple[str, str]] | None = None,
) -> BackupSource:
    """Backups under ``root`` on the given days, of the given ``(schema, table)`` pairs or of
    every table when ``tables`` is None.

    Each day is listed with one glob: over the folders of the given tables, or over ``<root>/<YYYYMMDD>/*/*/*`` for
    all. The listing cost follows the request, never the whole root; the data lines are then read by Spark from the
    backup directories that hold data files. Header files keep every byte.
    """
    wanted = None if tables is None else sorted(set(tables))
    folders = "*/*" if wanted is None else "{" + ",".join(f"{_literal(s)}/{_literal(t)}" for s, t in wanted) + "}"
    listing, lines, headers, data_dirs = [], [], [], set()
    for day in days if wanted is None or wanted else []:
        label = day_label(day)
        for e in hadoop.glob_files(spark, f"{root.rstrip('/')}/{label}/{folders}/*"):
            schema, table = e.path.rstrip("/").split("/")[-3:-1]
            listing.append((f"{label}/{schema}/{table}/{e.name}", label, schema, table, e.name, e.size, e.modified_at))
            if e.name == HEADER_FILE:
                content = hadoop.read_bytes(spark, e.path) or b""
                headers.append((day, schema, table, content))
                lines.append((day, schema, table, HEADER_FILE, re.split("\r\n|\n|\r", content.decode("utf-8"))[0]))
            elif not e.name.startswith(("_", ".")):
                data_dirs.add(backup_dir(root, day, schema, table))
    files = spark.createDataFrame(listing, FILES_SCHEMA)
    header_df = spark.createDataFrame(lines, LINES_SCHEMA)
    contents = spark.createDataFrame(headers, HEADERS_SCHEMA)
    if not data_dirs:
        return BackupSource(header_df, files, contents, root)
    path = F.col("_metadata.file_path")
    parts = F.split(path, "/")
    n = F.size(parts)
    raw = spark.read.text(sorted(data_dirs)).select(
        F.try_to_date(path_name(F.element_at(parts, n - 3)), "yyyyMMdd").alias("snapshot_date"),
        path_name(F.element_at(parts, n - 2)).alias("schema_name"),
        path_name(F.element_at(parts, n - 1)).alias("table_name"),
        path_name(F.element_at(parts, n)).alias("file_name"),
        F.col("value").alias("line"),
    )
    return BackupSource(raw.unionByName(header_df), files, contents, root)
