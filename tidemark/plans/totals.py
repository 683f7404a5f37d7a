"""Invoice totals per tenant and currency, kept up to date by the invoices that each backup gained and lost.

Layout under the store's root::

    changes/run_id=R/part-*.parquet   invoices that a day gained (change 1) or lost (-1) against the backup before it
    totals/run_id=R/part-*.parquet    schema_name, snapshot_date, currency, invoices, total
    days/part-*.parquet               schema_name, snapshot_date, run_id: the loaded days, written last

An updated invoice is lost with its old values and gained with its new ones. ``changes`` tells why a total moved.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import day_range
from tidemark.operators.bag import join_by_backup
from tidemark.operators.layout import field, named_fields
from tidemark.plans.sql import BACKUP_CTES
from tidemark.session import run_folder
from tidemark.sources import hadoop
from tidemark.sources.backups import BACKUP, data_lines, existing_backups
from tidemark.sources.tables import BackupSource, read_backup_tables

TABLE_NAME = "invoices"
DAY = ["schema_name", "snapshot_date"]
#: An amount is read only in this form; all others are left out, not guessed.
AMOUNT = r"^[0-9]{1,16}\.[0-9]{2}\z"
#: Stands for the base of days that no loaded day comes before.
NO_BASE = _dt.date(1900, 1, 1)


def counted_invoices(lines: DataFrame, names: DataFrame) -> DataFrame:
    """The invoices of each backup in ``names``: its columns but ``names``, ``id``, ``currency`` and ``amount``.

    Lines with more or fewer fields than the header or an unreadable amount are left out. Of several lines with one id,
    the smallest counts.
    """
    rows = join_by_backup(data_lines(lines), names).withColumn("_fields", F.split("line", r"\|", -1))
    good = rows.filter((F.size("_fields") == F.size("names")) & field("amount").rlike(AMOUNT))
    about = [c for c in names.columns if c != "names"]
    one = F.struct("line", field("currency").alias("currency"), field("amount").cast("decimal(18,2)").alias("amount"))
    return good.groupBy(*about, field("id").alias("id")).agg(F.min(one).alias("_one")).select(*about, "id", "_one.currency", "_one.amount")


class InvoiceTotals:
    CHANGES = "schema_name string, snapshot_date date, id string, currency string, amount decimal(18,2), change bigint, run_id string"
    TOTALS = "schema_name string, snapshot_date date, currency string, invoices bigint, total decimal(38,2), run_id string"
    DAYS = "schema_name string, snapshot_date date, run_id string"

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _read(self, part: str, schema: str) -> DataFrame:
        if not hadoop.exists(self.spark, f"{self.root}/{part}"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{part}")

    def read(self) -> DataFrame:
        """``schema_name, snapshot_date, currency, invoices, total`` of all loaded days."""
        days = self._read("days", self.DAYS)
        return self._read("totals", self.TOTALS).join(days, [*DAY, "run_id"], "left_semi").drop("run_id")

    def load(self, src: BackupSource) -> None:
        """Add the days of ``src`` that aren't loaded yet; loaded ones stay as they are.

        A new day starts from the totals of the usable backup before it, if ``src`` holds that too, and else from
        nothing. A backup is usable if its one header names id, amount and currency once each.
        """
        run_id, work = uuid.uuid4().hex, run_folder(self.spark, "invoice-totals")
        lines = src.lines.filter(F.col("table_name") == TABLE_NAME)
        usable = named_fields(lines, ["id", "amount", "currency"]).join(existing_backups(src.files), BACKUP, "left_semi")
        by_day = Window.partitionBy("schema_name").orderBy("snapshot_date")
        loaded = self._read("days", self.DAYS).select(*DAY, F.lit(True).alias("_loaded"))
        days = usable.join(loaded, DAY, "left").withColumn("new", F.col("_loaded").isNull()).withColumns({
            "next_day": F.lead("snapshot_date").over(by_day),
            "next_new": F.coalesce(F.lead("new").over(by_day), F.lit(False)),
            "base": F.coalesce(F.last(F.when(~F.col("new"), F.col("snapshot_date")), ignorenulls=True).over(by_day), F.lit(NO_BASE)),
        })
        days.filter("new OR next_new").drop("_loaded").write.parquet(f"{work}/days")  # frozen, as files may go on landing
        days = self.spark.read.parquet(f"{work}/days")
        new = days.filter("new").select(*DAY, "base")
        if new.isEmpty():
            return

        # An invoice comes on its day and goes again on the day of the next backup; what stays the same cancels out.
        moves = F.array(F.struct(F.when(F.col("new"), F.col("snapshot_date")).alias("day"), F.lit(1).alias("change")),
                        F.struct(F.when(F.col("next_new"), F.col("next_day")).alias("day"), F.lit(-1).alias("change")))
        changes = (
            counted_invoices(lines, days.drop("base"))
            .select("schema_name", "id", "currency", "amount", F.inline(moves))
            .filter("day IS NOT NULL")
            .groupBy("schema_name", F.col("day").alias("snapshot_date"), "id", "currency", "amount")
            .agg(F.sum("change").alias("change"))
            .filter("change != 0")
        )
        changes.write.parquet(f"{self.root}/changes/run_id={run_id}")
        changes = self._read("changes", self.CHANGES).filter(F.col("run_id") == run_id)

        moved = changes.groupBy(*DAY, "currency").agg(
            F.sum("change").alias("invoices"), F.sum(F.col("change") * F.col("amount").cast("decimal(18,2)")).cast("decimal(38,2)").alias("total")
        ).join(new, DAY)
        bases = new.select("schema_name", "base").distinct().withColumn("snapshot_date", F.col("base"))
        steps = moved.unionByName(self.read().join(bases, DAY))
        # Every currency goes on through days that don't change it.
        none = {"invoices": F.lit(0).cast("bigint"), "total": F.lit(0).cast("decimal(38,2)")}
        steps = steps.unionByName(steps.select("schema_name", "base", "currency").distinct().join(new, ["schema_name", "base"]).withColumns(none))
        so_far = Window.partitionBy("schema_name", "base", "currency").orderBy("snapshot_date")
        totals = steps.groupBy("schema_name", "base", "currency", "snapshot_date").agg(
            F.sum("invoices").alias("invoices"), F.sum("total").alias("total")
        ).select(*DAY, "base", "currency", F.sum("invoices").over(so_far).alias("invoices"),
                 F.sum("total").over(so_far).cast("decimal(38,2)").alias("total"))
        totals.filter("snapshot_date > base AND invoices > 0").drop("base").write.parquet(f"{self.root}/totals/run_id={run_id}")
        new.select(*DAY, F.lit(run_id).alias("run_id")).coalesce(1).write.mode("append").parquet(f"{self.root}/days")


def run_invoice_totals_refresh(spark: SparkSession, source_dir: str, first, last) -> DataFrame:
    """Totals of every day from ``first`` to ``last``: the first half is loaded first, the rest goes on from there."""
    store = InvoiceTotals(spark, f"{run_folder(spark, 'invoice-totals')}/store")
    src, days = read_backup_tables(spark, source_dir), day_range(first, last)
    store.load(src.on_days(days[: len(days) // 2]))
    store.load(src.on_days(days))
    return store.read()


INVOICE_TOTALS_REFRESH_SQL = "WITH" + BACKUP_CTES + r""",
one_header AS (
    SELECT schema_name, table_name, snapshot_date, string_split(min(header), '|') AS names
    FROM headers JOIN backups USING (schema_name, table_name, snapshot_date)
    WHERE table_name = 'invoices' AND snapshot_date BETWEEN DATE '{first}' AND DATE '{last}'
    GROUP BY ALL HAVING min(header) = max(header)
),
parts AS (
    SELECT schema_name, snapshot_date, line, names, string_split(line, '|') AS v
    FROM data JOIN one_header USING (schema_name, table_name, snapshot_date)
    WHERE len(list_filter(names, lambda x: x IN ('id', 'amount', 'currency'))) = 3
      AND list_contains(names, 'id') AND list_contains(names, 'amount') AND list_contains(names, 'currency')
),
named AS (
    SELECT schema_name, snapshot_date, line, v[list_position(names, 'id')] AS id,
           v[list_position(names, 'amount')] AS amount, v[list_position(names, 'currency')] AS currency
    FROM parts WHERE len(v) = len(names)
),
counted AS (
    SELECT schema_name, snapshot_date, id, arg_min(currency, line) AS currency, arg_min(amount, line) AS amount
    FROM named WHERE regexp_full_match(amount, '[0-9]{{1,16}}\.[0-9]{{2}}') GROUP BY ALL
)
SELECT schema_name, snapshot_date, currency, count(*)::BIGINT AS invoices,
       sum(amount::DECIMAL(18, 2))::DECIMAL(38, 2) AS total
FROM counted GROUP BY ALL"""
