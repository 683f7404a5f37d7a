"""Helpers that several operators of this package use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import run_folder


#: Rows handed to Python at a time. Texts can be long, and Spark's default of 10,000 can fill a worker's memory.
ROWS_PER_BATCH = "1000"


def small_batches(spark: SparkSession) -> None:
    """Make this session hand rows to Python in batches that suit whole texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts the lineage, so that later steps neither repeat the work nor depend on one executor's disk, and
    gives Spark the true size of a small table.
    """
    folder = run_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def with_group_index(df: DataFrame, group: str, order: list[str], name: str, slices: int = 256) -> DataFrame:
    """Add ``name``: the row's place within its ``group``, gapless from 0.

    A group is numbered in ``slices`` parts, chosen by a hash of ``order`` and sorted by it inside, so that a
    group holding much of the table is spread over many tasks. ``group`` must not be null.
    """
    part = F.pmod(F.xxhash64(*order), F.lit(slices)).cast("int")
    rows = df.withColumn("_part", part)
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(group, "_part")
        .agg(F.count("*").alias("_n"))
        .select(group, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    inside = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order)) - 1
    return (
        rows.withColumn("_inside", inside)
        .join(starts, [group, "_part"])
        .withColumn(name, F.col("_start") + F.col("_inside"))
        .drop("_part", "_inside", "_start")
    )
