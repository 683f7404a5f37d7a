"""One typed table of new invoice lines, loaded day by day.

Layout under the table's root::

    rows/run_id=R/snapshot_date=D/part-*.parquet      typed rows
    aside/run_id=R/snapshot_date=D/part-*.parquet     lines that don't fit, with table and reason
    loads/part-*.parquet                              snapshot_date, run_id, loaded_at

A day's rows are those of its latest load, so loading a day again replaces it, even by nothing. ``loads`` is written last.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import day_range
from tidemark.operators.bag import expand_copies, join_by_backup
from tidemark.operators.history import daily_new_counts
from tidemark.plans.sql import BACKUP_CTES, DAILY_DELTA_CTE, DAY_PAIRS_CTE
from tidemark.session import run_folder
from tidemark.sources.backups import BACKUP, header_lines
from tidemark.sources.tables import BackupSource, read_backup_tables

TABLE_NAME = "invoices"
#: Typed fields: what their text must look like, and how it is read.
TYPED = {
    "id": (r"^[0-9]+\z", "bigint"),
    "customer_id": (r"^[0-9]+\z", "bigint"),
    "issued_on": (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "date"),
    "amount": (r"^[0-9]+\.[0-9]{2}\z", "decimal(18,2)"),
}
TEXTS = ["currency", "status", "note", "channel"]
ROWS = (
    "schema_name string, id bigint, customer_id bigint, issued_on date, amount decimal(18,2), currency string, "
    "status string, note string, channel string, run_id string, snapshot_date date"
)


def typed_invoices(src: BackupSource, first, last) -> DataFrame:
    """New invoice lines of each day against the day before, read by the day's header.

    Columns: the backup, ``line``, ``copies``, the typed and text fields, and ``reason``: why a line doesn't fit (the
    number of its 'fields', or the first typed field that can't be read), null if it does. A text field that the header
    lacks is null. Days without a header, or with several different ones, give nothing.
    """
    only = BackupSource(*(df.filter(F.col("table_name") == TABLE_NAME) for df in (src.lines, src.files)))
    headers = header_lines(only.lines).groupBy(*BACKUP).agg(F.min("header").alias("h"), F.max("header").alias("_other")).filter("h = _other")
    names = headers.select(*BACKUP, F.split("h", r"\|", -1).alias("_names"))
    lines = join_by_backup(daily_new_counts(only, first, last), names).withColumn("_fields", F.split("line", r"\|", -1))

    def text(name: str) -> Column:
        return F.get("_fields", F.array_position("_names", name).cast("int") - 1)

    read = {n: F.when(text(n).rlike(pattern), text(n).try_cast(kind)) for n, (pattern, kind) in TYPED.items()}
    reason = F.when(F.size("_fields") != F.size("_names"), "fields")
    for name in TYPED:
        reason = reason.when(F.col(name).isNull(), name)
    return lines.withColumns(read | {n: text(n) for n in TEXTS}).withColumn("reason", reason).drop("_fields", "_names")


def load_invoices(spark: SparkSession, src: BackupSource, first, last, root: str) -> DataFrame:
    """Load the new invoice lines of every day after ``first`` up to ``last``, and return the whole table."""
    run_id, work = uuid.uuid4().hex, run_folder(spark, "invoice-load")
    typed_invoices(src, first, last).write.parquet(f"{work}/read")
    found = spark.read.parquet(f"{work}/read")
    fits = expand_copies(found.filter("reason IS NULL").select("schema_name", "snapshot_date", *TYPED, *TEXTS, "copies"))
    fits.write.partitionBy("snapshot_date").parquet(f"{root}/rows/run_id={run_id}")
    found.filter("reason IS NOT NULL").select(*BACKUP, "line", "copies", "reason").write.partitionBy("snapshot_date").parquet(
        f"{root}/aside/run_id={run_id}"
    )
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    loads = [(day, run_id, now) for day in day_range(first, last)[1:]]
    spark.createDataFrame(loads, "snapshot_date date, run_id string, loaded_at timestamp_ntz").coalesce(1).write.mode("append").parquet(f"{root}/loads")
    return read_invoices(spark, root)


def read_invoices(spark: SparkSession, root: str) -> DataFrame:
    """The typed table: each day's rows from its latest load."""
    loads = spark.read.parquet(f"{root}/loads").groupBy("snapshot_date").agg(F.max_by("run_id", "loaded_at").alias("run_id"))
    rows = spark.read.schema(ROWS).parquet(f"{root}/rows")
    return rows.join(loads, ["snapshot_date", "run_id"], "left_semi").select("schema_name", "snapshot_date", *TYPED, *TEXTS)


def run_invoice_delta_load(spark: SparkSession, source_dir: str, first, last) -> DataFrame:
    return load_invoices(spark, read_backup_tables(spark, source_dir), first, last, f"{run_folder(spark, 'invoices')}/table")


INVOICE_DELTA_LOAD_SQL = "WITH" + BACKUP_CTES + "," + DAY_PAIRS_CTE + "," + DAILY_DELTA_CTE + r""",
one_header AS (
    SELECT schema_name, table_name, snapshot_date, string_split(min(header), '|') AS names
    FROM headers WHERE table_name = 'invoices' GROUP BY ALL HAVING min(header) = max(header)
),
parts AS (
    SELECT d.schema_name, d.snapshot_date, h.names, string_split(d.line, '|') AS v
    FROM daily_delta d JOIN one_header h USING (schema_name, table_name, snapshot_date)
),
named AS (
    SELECT schema_name, snapshot_date, v[list_position(names, 'id')] AS id, v[list_position(names, 'customer_id')] AS customer_id,
           v[list_position(names, 'issued_on')] AS issued_on, v[list_position(names, 'amount')] AS amount,
           v[list_position(names, 'currency')] AS currency, v[list_position(names, 'status')] AS status,
           v[list_position(names, 'note')] AS note, v[list_position(names, 'channel')] AS channel
    FROM parts WHERE len(v) = len(names)
)
SELECT schema_name, snapshot_date, try_cast(id AS BIGINT) AS id, try_cast(customer_id AS BIGINT) AS customer_id,
       try_cast(issued_on AS DATE) AS issued_on, try_cast(amount AS DECIMAL(18, 2)) AS amount, currency, status, note, channel
FROM named
WHERE regexp_full_match(id, '[0-9]+') AND try_cast(id AS BIGINT) IS NOT NULL
  AND regexp_full_match(customer_id, '[0-9]+') AND try_cast(customer_id AS BIGINT) IS NOT NULL
  AND regexp_full_match(issued_on, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_cast(issued_on AS DATE) IS NOT NULL
  AND regexp_full_match(amount, '[0-9]+\.[0-9]{{2}}') AND try_cast(amount AS DECIMAL(18, 2)) IS NOT NULL"""
