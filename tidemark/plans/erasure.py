"""Erasing records from stored backups and hashed dumps, on request of those they are about.

Cleaned files are kept under a root of their own, one folder for each file::

    dump_dir=D/schema_name=S/table_name=T/file_name=F/part-*.parquet    line, removed, run_id

Each has a row for every line left and one with ``removed``, the number of lines erased, so that a file that lost all its
lines is known too. :meth:`CleanedFiles.current` gives the backups with cleaned files in place of the original ones.
A file that is cleaned again replaces its earlier form, so nothing erased stays under the root. The original files belong
to their owner, who deletes those listed in the report; indexes, archives and deltas made from them have to be built anew.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.bag import join_by_backup
from tidemark.plans import publish
from tidemark.session import run_folder
from tidemark.sources import hadoop

FILE = ("dump_dir", "schema_name", "table_name", "file_name")
STORED = "line string, removed bigint, run_id string, dump_dir string, schema_name string, table_name string, file_name string"


class CleanedFiles:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def stored(self) -> DataFrame:
        if not hadoop.exists(self.spark, self.root):
            return self.spark.createDataFrame([], STORED)
        return self.spark.read.schema(STORED).parquet(self.root)

    def current(self, lines: DataFrame) -> DataFrame:
        """``lines`` (a file's four names and ``line``) with cleaned files in place of the original ones."""
        stored = self.stored()
        untouched = join_by_backup(lines, stored.filter("removed IS NOT NULL").select(*FILE), "left_anti", on=FILE)
        return untouched.select(*FILE, "line").unionByName(stored.filter("removed IS NULL").select(*FILE, "line"))

    def erase(self, lines: DataFrame, requests: DataFrame, table_name: str) -> DataFrame:
        """Erase every line whose id is requested (``schema_name, id``) from the files of all tables called ``table_name``.

        A line's id is its text before the first ``|``, compared exactly. Leftovers of interrupted copies are cleaned as
        well; header and marker files stay. Files that lose nothing aren't written. One row per cleaned file: its four
        names, ``removed`` and ``kept`` lines. Running it again with the same requests finds nothing.
        """
        run_id, work = uuid.uuid4().hex, run_folder(self.spark, "erasure")
        mine = self.current(lines.filter((F.col("table_name") == table_name) & ~F.col("file_name").startswith("_")))
        mine = mine.filter(F.col("table_name") == table_name).withColumn("id", F.when(F.instr("line", "|") > 0, F.substring_index("line", "|", 1)))
        wanted = requests.select("schema_name", "id").distinct()
        hit = mine.join(wanted, ["schema_name", "id"], "left_semi").groupBy(*FILE).agg(F.count(F.lit(1)).alias("removed"))
        # A large file is dealt into several parts, a small one stays whole.
        parts = (F.floor(F.sum(F.octet_length("line") + 1) / publish.TARGET_FILE_BYTES) + 1).alias("parts")
        hit = hit.join(mine.groupBy(*FILE).agg(parts), list(FILE))
        hit.write.parquet(f"{work}/files")  # names and numbers only
        hit = self.spark.read.parquet(f"{work}/files")
        if hit.isEmpty():
            return hit.drop("parts").withColumn("kept", F.lit(0).cast("bigint"))
        left = join_by_backup(mine, hit.select(*FILE, "parts"), on=FILE).join(wanted, ["schema_name", "id"], "left_anti")
        part = F.pmod(F.xxhash64("line", F.spark_partition_id()), F.col("parts")).alias("_part")
        rows = left.select("line", F.lit(None).cast("bigint").alias("removed"), *FILE, part).unionByName(
            hit.select(F.lit(None).cast("string").alias("line"), "removed", *FILE, F.lit(0).cast("bigint").alias("_part"))
        )
        # The tasks grow in number with the files: creating one takes longer than filling a small one.
        tasks = max(self.spark.sparkContext.defaultParallelism, hit.agg(F.sum("parts")).first()[0] // publish.FOLDERS_PER_TASK)
        rows = rows.withColumn("run_id", F.lit(run_id)).repartition(tasks, *FILE, "_part").drop("_part")
        if hadoop.exists(self.spark, self.root):
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*FILE).parquet(self.root)
        else:
            # Nothing to replace yet: one move puts all files in place, where an overwrite goes from folder to folder.
            rows.write.partitionBy(*FILE).parquet(f"{self.root}-{run_id}")
            hadoop.move_into_place(self.spark, f"{self.root}-{run_id}", self.root)
        return self.stored().filter(F.col("run_id") == run_id).groupBy(*FILE).agg(
            F.sum("removed").alias("removed"), F.count_if(F.col("removed").isNull()).alias("kept")
        )
