"""Trends over daily delta sizes: change rates, busiest tables, schema roll-ups, forecasts
and anomaly scores. All start from :func:`tidemark.operators.history.daily_delta_sizes`,
one small row per table and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.backups import BACKUP, TABLE

#: Independent buckets for the first round of a per-day top-k (see :func:`top_changing`).
TOPK_BUCKETS = 64


def change_rate_trend(sizes: DataFrame) -> DataFrame:
    """Daily share of new lines per table and its mean over the trailing seven days."""
    rate = F.when(F.col("total_lines") > 0, F.col("new_lines") / F.col("total_lines"))
    w = Window.partitionBy(*TABLE).orderBy(F.unix_date("snapshot_date")).rangeBetween(-6, 0)
    return (
        sizes.withColumn("change_rate", rate.cast("double"))
        .withColumn("rate_7d", F.avg("change_rate").over(w))
        .select(*BACKUP, "new_lines", "total_lines", "change_rate", "rate_7d")
    )


def top_changing(sizes: DataFrame, k: int = 5) -> DataFrame:
    """Per day, the ``k`` tables with most new lines (ties by schema, then table).

    Two rounds so that no task ranks all tables of a day: first the top ``k`` within each
    of ``TOPK_BUCKETS`` hash buckets of tables, then the top ``k`` of those few survivors.
    """
    order = [F.col("new_lines").desc(), F.col("schema_name").asc(), F.col("table_name").asc()]
    bucket = F.pmod(F.xxhash64(*TABLE), F.lit(TOPK_BUCKETS))
    first = (
        sizes.withColumn("_bucket", bucket)
        .withColumn("_r", F.row_number().over(Window.partitionBy("snapshot_date", "_bucket").orderBy(*order)))
        .filter(F.col("_r") <= k)
    )
    final = first.withColumn("rank", F.row_number().over(Window.partitionBy("snapshot_date").orderBy(*order)))
    return final.filter(F.col("rank") <= k).select(
        "snapshot_date", F.col("rank").cast("int").alias("rank"), *TABLE, "new_lines"
    )


def churn_by_schema(sizes: DataFrame) -> DataFrame:
    """Per day, totals per schema and one overall row (``schema_name`` null)."""
    agg = sizes.rollup("snapshot_date", "schema_name").agg(
        F.count(F.lit(1)).alias("tables"),
        F.sum("new_lines").cast("bigint").alias("new_lines"),
        F.sum("distinct_new").cast("bigint").alias("distinct_new"),
        F.grouping_id().alias("_g"),
    )
    return agg.filter(F.col("_g") < 3).select("snapshot_date", "schema_name", "tables", "new_lines", "distinct_new")


def delta_size_forecast(sizes: DataFrame, horizon_days: int = 1) -> DataFrame:
    """Next-day forecast of each table's new lines from its daily history.

    A least-squares line through (day, new_lines) over the table's history, evaluated one
    day after its last day and floored at zero; ``trailing_mean_7d`` is given beside it as
    the simple fallback. Closed-form sums, so one small aggregate per table.
    """
    x = F.unix_date("snapshot_date").cast("double")
    y = F.col("new_lines").cast("double")
    s = sizes.groupBy(*TABLE).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x).alias("sx"),
        F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"),
        F.sum(x * y).alias("sxy"),
        F.max("snapshot_date").alias("last_day"),
    )
    w = Window.partitionBy(*TABLE).orderBy(F.col("snapshot_date").desc())
    recent = (
        sizes.withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") <= 7)
        .groupBy(*TABLE)
        .agg(F.avg("new_lines").alias("trailing_mean_7d"))
    )
    den = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(den != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / den).otherwise(F.lit(0.0))
    intercept = (F.col("sy") - slope * F.col("sx")) / F.col("n")
    target = F.date_add("last_day", horizon_days)
    fitted = intercept + slope * F.unix_date(target).cast("double")
    return s.join(recent, TABLE).select(
        *TABLE,
        target.alias("forecast_date"),
        F.greatest(F.lit(0.0), fitted).alias("forecast_new_lines"),
        slope.alias("trend_per_day"),
        "trailing_mean_7d",
        F.col("n").cast("int").alias("history_days"),
    )


def delta_anomaly_scores(sizes: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Robust z-score of each table-day delta size against that table's whole history.

    score = 0.6745 * (new_lines - median) / MAD, using the table's median and median
    absolute deviation (MAD, floored at 1 line) so one broken backup cannot mask itself.
    Days scoring above ``threshold`` in absolute value are flagged.
    """
    med = sizes.groupBy(*TABLE).agg(F.percentile("new_lines", 0.5).alias("median"))
    dev = sizes.join(med, TABLE).withColumn("_absdev", F.abs(F.col("new_lines") - F.col("median")))
    mad = dev.groupBy(*TABLE).agg(F.percentile("_absdev", 0.5).alias("mad"))
    scored = dev.join(mad, TABLE).withColumn(
        "score", F.lit(0.6745) * (F.col("new_lines") - F.col("median")) / F.greatest(F.col("mad"), F.lit(1.0))
    )
    return scored.select(
        *BACKUP,
        "new_lines",
        F.col("median").alias("median_new_lines"),
        F.col("mad").alias("mad_new_lines"),
        "score",
        (F.abs(F.col("score")) > threshold).alias("anomalous"),
    )
