"""Bags of lines as counted sets, and turning counts back into rows.

Backups repeat lines heavily (a heartbeat line can be a third of a table), so every set
operation here first collapses repeats into ``copies`` with a grouped count. Spark runs the
count partially before the shuffle, so a hot line costs one row per map task instead of
one per copy, and every later join or window sees each key once.

:func:`expand_copies` restores the repeats at the end. A line with many copies is cut into
chunks of at most ``chunk_rows`` copies; the chunks are spread over partitions before they
are expanded, so one hot line never becomes one giant task and no array ever holds more
than ``chunk_rows`` elements.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sources.backups import BACKUP

#: Copies produced by one expanded row; bounds per-row memory and task skew.
CHUNK_ROWS = 1 << 16


def count_copies(df: DataFrame, keys: list[str], name: str = "copies") -> DataFrame:
    """``keys`` plus the number of rows holding them (partial aggregation before the shuffle)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


#: Parts that the lines of one backup are dealt into when they meet a table of backups.
PARTS = 16


def join_by_backup(
    rows: DataFrame, backups: DataFrame, how: str = "inner", by: str = "line", on: tuple[str, ...] = tuple(BACKUP)
) -> DataFrame:
    """Join ``rows`` of many backups with a small table about backups, on the backup's key (or that of its files).

    Spark sends the small table to all tasks where it can. Where it can't, the rows are shuffled by key and a hash of
    column ``by``, so that one large backup never ends up in one task.
    """
    parts = backups.withColumn("_part", F.explode(F.array(*map(F.lit, range(PARTS)))))
    part = F.pmod(F.xxhash64(by), F.lit(PARTS)).cast("int")
    return rows.withColumn("_part", part).join(parts, [*on, "_part"], how).drop("_part")


def expand_copies(
    df: DataFrame,
    copies: str = "copies",
    chunk_rows: int = CHUNK_ROWS,
    spread: bool | int = True,
    deal: list[Column] | None = None,
) -> DataFrame:
    """One row per copy: each input row is repeated ``copies`` times and the column dropped.

    With ``spread`` the chunk rows are hash-partitioned on all their columns into the
    session's shuffle parallelism (at least the cluster's core count) before the expansion, so the copies of a hot line are
    produced by many tasks. The partition count is explicit because the chunk rows are
    tiny: adaptive coalescing, which sizes partitions by shuffled bytes, would otherwise
    pack them all into one task whatever the number of copies they stand for. An integer
    ``spread`` gives the partition count itself (callers that know the output size), and
    ``deal`` other columns to partition by; ``_chunk`` is the number of a line's chunk.
    """
    keep = [c for c in df.columns if c != copies]
    n = F.col(copies).cast("long")
    chunked = df.filter(n > 0).select(
        *keep,
        n.alias("_n"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / F.lit(chunk_rows)).cast("long"))).alias("_chunk"),
    )
    sized = chunked.select(
        *keep, F.least(F.lit(chunk_rows).cast("long"), F.col("_n") - F.col("_chunk") * F.lit(chunk_rows)).alias("_k"),
        "_chunk",
    )
    if spread is True:
        # At least one task per core of the cluster, so a large output is never funnelled
        # into fewer tasks than the cluster can run at once.
        cores = df.sparkSession.sparkContext.defaultParallelism
        setting = str(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        parts = max(int(setting) if setting.isdigit() else 0, cores)
    else:
        parts = int(spread)
    if parts > 1:
        sized = sized.repartition(parts, *(deal or [*map(F.col, keep), F.col("_chunk")]))
    elif parts == 1:
        sized = sized.coalesce(1)
    return sized.select(*keep, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_k"))).alias("_i")).drop("_i")
