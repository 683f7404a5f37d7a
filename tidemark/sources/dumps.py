"""Read caret-packed hashed dumps straight from their text files.

A dump of backup ``<root>/<YYYYMMDD>/<schema>/<table>/`` lies in
``<root>/<YYYYMMDD>H/<schema>/<table>/`` as gzip text, one ``<line>^<hash>`` per line.
The result has the shape of an ``index_lines`` table (``dump_dir, schema_name,
table_name, file_name, packed``), so every operator in :mod:`tidemark.operators.index`
applies. Lines are read as plain text: a delimiter-splitting CSV reader would eat quotes
and split records at inner carets.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import day_label
from tidemark.sources import hadoop
from tidemark.sources.text import path_name


def dump_dir(root: str, day: _dt.date, schema: str, table: str) -> str:
    return f"{root.rstrip('/')}/{day_label(day)}H/{schema}/{table}"


def read_hashed_dumps(
    spark: SparkSession, root: str, days: Iterable[_dt.date], tables: Iterable[tuple[str, str]]
) -> DataFrame:
    """Packed lines of the dumps of the given tables and days that exist under ``root``."""
    folders = [dump_dir(root, d, s, t) for d in days for s, t in tables]
    present = [f for f in folders if hadoop.exists(spark, f)]
    if not present:
        return spark.createDataFrame(
            [], "dump_dir string, schema_name string, table_name string, file_name string, packed string"
        )
    parts = F.split(F.col("_metadata.file_path"), "/")
    n = F.size(parts)
    return spark.read.text(present).select(
        path_name(F.element_at(parts, n - 3)).alias("dump_dir"),
        path_name(F.element_at(parts, n - 2)).alias("schema_name"),
        path_name(F.element_at(parts, n - 1)).alias("table_name"),
        path_name(F.element_at(parts, n)).alias("file_name"),
        F.col("value").alias("packed"),
    )
