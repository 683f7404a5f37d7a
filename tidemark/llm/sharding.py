"""Shards that follow a Hilbert curve through several metadata columns.

Each column is quantised into equally full steps. The Hilbert index of a row's steps puts rows that are close in
all columns close together, so that shards, cut as runs along the curve, cover a narrow range of every column and
a reader can skip most files by their column ranges.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.shared import stored, with_group_index

#: Bits per column: 16 steps.
BITS = 4


def hilbert_index(point: Column, dimensions: int, bits: int) -> Column:
    """Place of a grid point, an array of coordinates below ``2 ** bits``, on the Hilbert curve.

    Goes from the highest bit down, exchanging or inverting the lower bits as the curve turns, then undoes the Gray
    code. ``bits * dimensions`` must stay under 64.
    """

    def turn(x: Column, step: Column) -> Column:
        i, q = step["i"], step["q"]
        exchange = F.get(x, F.lit(0)).bitwiseXOR(F.get(x, i)).bitwiseAND(q - 1)
        return F.transform(x, lambda v, j: F.when(
            F.get(x, i).bitwiseAND(q) != 0, F.when(j == 0, v.bitwiseXOR(q - 1)).otherwise(v)
        ).otherwise(F.when((j == 0) | (j == i), v.bitwiseXOR(exchange)).otherwise(v)))

    def steps(lowest: int) -> Column:
        """Every bit from the highest to ``lowest``, and every coordinate for each."""
        pairs = [(1 << b, i) for b in range(bits - 1, lowest - 1, -1) for i in range(dimensions)]
        return F.array(*(F.struct(F.lit(q).cast("long").alias("q"), F.lit(i).alias("i")) for q, i in pairs))

    def xor(values: Column) -> Column:
        return F.aggregate(values, F.lit(0).cast("long"), lambda total, v: total.bitwiseXOR(v))

    def let(value: Column, then: Callable[[Column], Column]) -> Column:
        """``then`` with a variable in the place of ``value``, which is evaluated once."""
        return F.transform(F.array(value), then)[0]

    def gray(x: Column) -> Column:
        last = F.get(x, F.lit(dimensions - 1))
        return xor(F.array(*(F.when(last.bitwiseAND(1 << b) != 0, (1 << b) - 1).otherwise(0).cast("long") for b in range(bits))))

    def interleaved(x: Column, code: Column) -> Column:
        return F.aggregate(steps(0), F.lit(0).cast("long"), lambda index, s: index * 2 + F.when(
            F.get(x, s["i"]).bitwiseXOR(code).bitwiseAND(s["q"]) != 0, 1).otherwise(0))

    turned = F.aggregate(steps(1), point.cast("array<long>"), turn) if bits > 1 else point.cast("array<long>")
    return let(turned, lambda x: let(
        F.transform(x, lambda v, j: xor(F.slice(x, F.lit(1), j + 1))), lambda y: let(gray(y), lambda code: interleaved(y, code))
    ))


def _borders(rows: DataFrame, column: str, steps: int) -> list:
    """Up to ``steps - 1`` values that part all rows into equally full steps: each is the last one of its step.

    The distinct values are counted, sorted by ranges and numbered through, so no task holds more than a range.
    """
    counts = rows.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("v")).agg(F.count("*").alias("n"))
    counts = stored(counts.repartitionByRange("v").withColumn("_range", F.spark_partition_id()), "shard-values")
    total = counts.agg(F.sum("n")).first()[0] or 0
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    starts = counts.groupBy("_range").agg(F.sum("n").alias("_n")).select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    end = F.col("_start") + F.sum("n").over(Window.partitionBy("_range").orderBy("v"))
    lasts = F.array(*(F.lit(-(-i * total // steps)).cast("long") for i in range(1, steps)))
    placed = counts.join(F.broadcast(starts), "_range").withColumn("_end", end)
    found = placed.filter(F.exists(lasts, lambda last: (last > F.col("_end") - F.col("n")) & (last <= F.col("_end"))))
    return [r["v"] for r in found.select("v").orderBy("v").collect()]


def shard_and_slot(total: int, shards: int) -> tuple[Column, Column]:
    """Shard and slot of a row, given its ``_place`` among ``total`` along the curve."""
    shard = F.expr(f"(cast(_place as bigint) * {shards}) div {max(1, total)}")
    first = F.expr(f"((cast(_place as bigint) * {shards}) div {max(1, total)} * {total}L + {shards - 1}) div {shards}")
    return shard.cast("int"), F.col("_place") - first


def shard_rows(df: DataFrame, id_col: str, dimensions: list[str], shards: int, bits: int = BITS) -> DataFrame:
    """Add ``shard`` and ``slot``: ``shards`` runs along the curve, whose row counts differ by at most one.

    ``slot`` numbers the rows of a shard from 0. Nulls take the lowest step of their column. Rows of one cell of
    the curve are dealt in hash order of their id, so a cell that holds much of the table is cut like any other.
    ``df`` should hold only the columns that are needed, as it is shuffled.
    """
    rows = stored(df.withColumns({f"_d{i}": F.col(d) for i, d in enumerate(dimensions)}), "shard-metadata")
    total, columns = rows.count(), [f"_d{i}" for i in range(len(dimensions))]

    def step(d: str, borders: list) -> Column:
        return reduce(lambda so_far, c: so_far + F.when(F.col(d) > F.lit(c), 1).otherwise(0), borders, F.lit(0))

    point = F.array(*(step(d, _borders(rows, d, 1 << bits)) for d in columns))
    rows = rows.withColumn("_cell", hilbert_index(point, len(dimensions), bits)).drop(*columns)
    cells = rows.groupBy("_cell").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.select("_cell", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    shard, slot = shard_and_slot(total, shards)
    return (
        with_group_index(rows, "_cell", [id_col], "_nth")
        .join(starts, "_cell")
        .withColumn("_place", F.col("_first") + F.col("_nth"))
        .withColumns({"shard": shard, "slot": slot})
        .drop("_cell", "_nth", "_first", "_place")
    )


def write_shards(df: DataFrame, id_col: str, dimensions: list[str], shards: int, path: str) -> None:
    """Write ``df`` with all its columns to ``path``, one folder per shard, rows in slot order.

    Rows of one id share a shard and slot. The new columns are called ``shard`` and ``slot``, with as many underscores
    behind as it takes to differ from those of ``df``.
    """
    names = {}
    for name in ("shard", "slot"):
        names[name] = name
        while names[name].lower() in map(str.lower, df.columns):
            names[name] += "_"
    placed = shard_rows(df.select(id_col, *(F.col(d).alias(f"_m{i}") for i, d in enumerate(dimensions))), id_col,
                        [f"_m{i}" for i in range(len(dimensions))], shards)
    places = placed.groupBy(F.col(id_col).alias("_id")).agg(F.min(F.struct("shard", "slot")).alias("_p"))
    rows = df.join(places, F.col(id_col).eqNullSafe(F.col("_id"))).withColumns({n: F.col(f"_p.{c}") for c, n in names.items()}).drop("_id", "_p")
    rows.repartition(names["shard"]).sortWithinPartitions(*names.values()).write.partitionBy(names["shard"]).parquet(path)
