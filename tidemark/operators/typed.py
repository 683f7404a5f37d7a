"""Deltas of typed exports (one row per entity per day, any column types).

Two rows are equal when every column other than ``snapshot_date`` is equal null-safely:
null equals null, NaN equals NaN, 0.0 equals -0.0, timestamps to the microsecond, strings
exactly, arrays in order with ``[]`` not equal to null, and a null struct differs from a
struct of nulls. All comparisons go through :func:`typed_fingerprint`, a SHA-256 of an
injective canonical encoding of the row, so joins and groupings use one narrow string key
instead of null-safe comparisons on nested columns. Output rows keep their stored values.

Anti joins keep the later export's rows in place. The earlier side is de-duplicated on a
shuffle of its own (see :func:`distinct_keys`), so the join shuffles both inputs itself;
that is the shape in which adaptive execution detects a fingerprint covering a huge share
of the later rows and splits its partition over several tasks (a skew join on the left
side of the left-anti join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.dates import day_range, parse_day
from tidemark.functions.fingerprint import typed_fingerprint

DATE = "snapshot_date"


def value_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in (DATE, "fingerprint")]


def with_fingerprint(df: DataFrame) -> DataFrame:
    return df.withColumn("fingerprint", typed_fingerprint(df, value_columns(df)))


def distinct_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct ``keys`` of ``df``, grouped on the keys plus the fingerprint's length.

    The extra grouping column changes nothing in the result, but it keeps this
    aggregation's hash partitioning from matching the join keys, so the join that consumes
    it gets its own shuffle on both sides: adaptive execution can then split a hot key of
    the other side (it only splits joins whose inputs are both plain shuffles).
    """
    return (
        df.select(*keys, F.length("fingerprint").alias("_len"))
        .distinct()
        .select(*keys)
    )


def typed_row_fingerprint(rows: DataFrame, key: str = "member_id") -> DataFrame:
    """``snapshot_date``, the key and the row's fingerprint, one row per input row."""
    return with_fingerprint(rows).select(DATE, key, "fingerprint")


def typed_pair_diff(rows: DataFrame, prev, curr) -> DataFrame:
    """Rows of ``curr`` with no equal row on ``prev``, repeated as on ``curr``."""
    p, c = parse_day(prev, "prev date"), parse_day(curr, "curr date")
    cols = rows.columns
    fp = with_fingerprint(rows.filter(F.col(DATE).isin(sorted({p, c}))))
    earlier = distinct_keys(fp.filter(F.col(DATE) == F.lit(p)), ["fingerprint"])
    return fp.filter(F.col(DATE) == F.lit(c)).join(earlier, "fingerprint", "left_anti").select(*cols)


def typed_daily_deltas(rows: DataFrame, first, last) -> DataFrame:
    """For each day D after ``first``: rows of D with no equal row on D-1."""
    days = day_range(first, last)
    cols = rows.columns
    fp = with_fingerprint(rows.filter(F.col(DATE).between(days[0], days[-1])))
    prior = distinct_keys(fp.select(F.date_add(DATE, 1).alias(DATE), "fingerprint"), [DATE, "fingerprint"])
    return (
        fp.filter(F.col(DATE) > F.lit(days[0]))
        .join(prior, [DATE, "fingerprint"], "left_anti")
        .select(*cols)
    )


def typed_keyed_changes(rows: DataFrame, first, last, key: str = "member_id") -> DataFrame:
    """Per day D and key present on D or D-1: ``insert``, ``delete`` or ``update`` when the
    sets of distinct rows of that key differ; unchanged keys give no row."""
    days = day_range(first, last)
    fp = with_fingerprint(rows.filter(F.col(DATE).between(days[0], days[-1]))).select(DATE, key, "fingerprint")
    today = fp.filter(F.col(DATE) > F.lit(days[0])).select(DATE, key, "fingerprint", F.lit(1).alias("_d"),
                                                             F.lit(0).alias("_y"))
    yesterday = fp.filter(F.col(DATE) < F.lit(days[-1])).select(
        F.date_add(DATE, 1).alias(DATE), key, "fingerprint", F.lit(0).alias("_d"), F.lit(1).alias("_y")
    )
    per_value = today.unionByName(yesterday).groupBy(DATE, key, "fingerprint").agg(
        F.max("_d").alias("_d"), F.max("_y").alias("_y")
    )
    per_key = per_value.groupBy(DATE, key).agg(
        F.max("_d").alias("on_day"), F.max("_y").alias("on_prev"), F.min(F.col("_d") * F.col("_y")).alias("_all")
    )
    change = (
        F.when((F.col("on_day") == 1) & (F.col("on_prev") == 0), F.lit("insert"))
        .when((F.col("on_day") == 0) & (F.col("on_prev") == 1), F.lit("delete"))
        .when(F.col("_all") == 0, F.lit("update"))
    )
    return per_key.select(DATE, key, change.alias("change")).filter(F.col("change").isNotNull())


def text_line(df: DataFrame) -> F.Column:
    """One JSON line per row, equal exactly when the rows are equal.

    Keys in name order; nulls kept; timestamps printed to the microsecond; doubles as text
    with -0.0 and NaN normalised; JSON escapes line breaks, so the line is one text line.
    """

    def norm(name: str, dtype: T.DataType) -> F.Column:
        c = F.col(name)
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            d = F.when(F.isnan(c), F.lit(float("nan"))).when(c == 0.0, F.lit(0.0)).otherwise(c.cast("double"))
            return d.cast("string").alias(name)
        if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
            return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(name)
        return c.alias(name)

    fields = sorted((f.name, f.dataType) for f in df.schema.fields if f.name not in (DATE, "fingerprint"))
    return F.to_json(F.struct(*[norm(n, t) for n, t in fields]), {"ignoreNullFields": "false"})
