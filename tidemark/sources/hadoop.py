"""Small-file access through Hadoop's ``FileSystem`` API.

Spark's file sources skip names starting with ``_`` or ``.``, so sidecar files such as
``_HEADER_000`` and ``_SUCCESS`` are invisible to ``spark.read``. They are tiny (one line),
so the driver reads and writes them directly, on any Hadoop filesystem (HDFS, S3A, GCS,
local). Writing through ``FileSystem`` also keeps checksum files consistent, which plain
Python file writes would not. Data files never pass through here.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


@lru_cache(maxsize=4)
def _classes(jvm):
    """``Path`` and ``IOUtils``, looked up once: each part of a class's name is a call to the JVM."""
    return jvm.org.apache.hadoop.fs.Path, jvm.org.apache.commons.io.IOUtils


def _path(spark: SparkSession, path: str):
    p = _classes(_jvm(spark))[0](path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _path(spark, path)
    fs.mkdirs(p)


def move_into_place(spark: SparkSession, src: str, dst: str) -> None:
    """Rename folder ``src`` to ``dst``, which must not exist yet (its parent is created)."""
    fs, s = _path(spark, src)
    _, d = _path(spark, dst)
    if fs.exists(d):
        raise FileExistsError(f"{dst} already exists")
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Create or replace a small file with ``data``."""
    fs, p = _path(spark, path)
    out = fs.create(p, True)
    try:
        if data:
            out.write(bytearray(data))
    finally:
        out.close()


def read_bytes(spark: SparkSession, path: str) -> bytes | None:
    """Content of a small file, or None when it does not exist."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        data = _classes(_jvm(spark))[1].toByteArray(stream)
    finally:
        stream.close()
    return bytes(data)


def file_uri(spark: SparkSession, path: str) -> str:
    """``path`` in the form Spark reports in ``_metadata.file_path``: scheme, authority
    when there is one, and the percent-encoded path."""
    fs, p = _path(spark, path)
    uri = fs.makeQualified(p).toUri()
    authority = uri.getRawAuthority()
    prefix = f"{uri.getScheme()}://{authority}" if authority else f"{uri.getScheme()}:"
    return prefix + str(uri.getRawPath())


@dataclass(frozen=True)
class FileEntry:
    path: str
    name: str
    size: int
    modified_at: _dt.datetime


def glob_files(spark: SparkSession, pattern: str) -> list[FileEntry]:
    """Files matching a Hadoop glob pattern (one listing call per path level, hidden and
    underscore names included)."""
    fs, p = _path(spark, pattern)
    found = fs.globStatus(p)
    if found is None:
        return []
    return [
        FileEntry(
            path=str(st.getPath().toString()),
            name=str(st.getPath().getName()),
            size=int(st.getLen()),
            modified_at=_dt.datetime.fromtimestamp(st.getModificationTime() / 1000.0, _dt.timezone.utc)
            .replace(tzinfo=None),
        )
        for st in found
        if st.isFile()
    ]
