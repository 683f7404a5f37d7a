"""Validation of user delta requests before any work is done.

A request names a table (``schema.table``) and optionally two dates as ``YYYYMMDD``. curr
defaults to the UTC date of submission and prev to the day before curr. A request is
valid when both dates name real days, prev is before curr and the table reference has the
form ``schema.table``; otherwise the first failing check is the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import strict_day

TABLE_REF_FORM = r"^[^.\s]+\.[^.\s]+$"


def validate_requests(requests: DataFrame) -> DataFrame:
    """One row per distinct ``request_id``: resolved dates, ``valid`` and ``reason``.

    Rows repeating a ``request_id`` are re-deliveries of one request and count once.
    """
    r = requests.dropDuplicates(["request_id"])
    ref = F.trim("table_ref")
    curr_given = F.col("curr_date").isNotNull()
    prev_given = F.col("prev_date").isNotNull()
    curr = F.when(curr_given, strict_day("curr_date")).otherwise(F.to_date("submitted_at"))
    r = r.withColumn("_curr", curr)
    prev = F.when(prev_given, strict_day("prev_date")).otherwise(F.date_sub("_curr", 1))
    r = r.withColumn("_prev", prev)
    reason = (
        F.when(F.col("_curr").isNull(), F.lit("bad curr date"))
        .when(F.col("_prev").isNull(), F.lit("bad prev date"))
        .when(F.col("_prev") >= F.col("_curr"), F.lit("prev not before curr"))
        .when(~ref.rlike(TABLE_REF_FORM), F.lit("bad table"))
    )
    return r.select(
        "request_id",
        ref.alias("table_ref"),
        F.col("_prev").alias("prev_date"),
        F.col("_curr").alias("curr_date"),
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        F.when(F.trim("dup_root") != "", F.col("dup_root")).alias("dup_root"),
    )
