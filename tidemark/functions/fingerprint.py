"""Row fingerprints, all built from Spark's own hash expressions (no Python per row).

* ``line_fingerprint``: SHA-256 of a text line's UTF-8 bytes as 64 lower-case hex digits.
  This is the index's algorithm; 256 bits make an accidental match of two different lines
  negligible even over trillions of lines.
* ``line_hash64``: XXH64 with seed 42, as a signed 64-bit integer. Cheap and narrow, but
  collisions become likely at scale, so it is only used where a caller asks for it.
* ``canonical_value`` / ``typed_fingerprint``: an injective text encoding of a typed row,
  then SHA-256 of it, so that two rows get the same fingerprint exactly when they are equal
  under null-safe rules (null equals null, NaN equals NaN, 0.0 equals -0.0, timestamps to the
  microsecond, lists in order, maps as sorted entries, structs field by field).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Name recorded with every index written by this library.
LINE_ALGORITHM = "sha256"


def line_fingerprint(col: Column | str = "line") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.sha2(c, 256)


def line_hash64(col: Column | str = "line") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.xxhash64(c)


def _framed(tag: str, text: Column) -> Column:
    """``<tag><length>:<text>``: self-delimiting, so concatenations decode uniquely."""
    return F.concat(F.lit(tag), F.length(text).cast("string"), F.lit(":"), text)


def canonical_value(c: Column, dtype: T.DataType, normalize: bool = True) -> Column:
    """Injective text form of a value of type ``dtype``; null becomes ``n``.

    With ``normalize`` the form follows value equality (``-0.0`` reads as ``0.0``, every
    NaN alike); without it, the form keeps the stored spelling apart.
    """
    if isinstance(dtype, T.StringType):
        body = _framed("s", c)
    elif isinstance(dtype, (T.FloatType, T.DoubleType)):
        d = c.cast("double")
        if normalize:
            d = F.when(F.isnan(d), F.lit(float("nan"))).when(d == 0.0, F.lit(0.0)).otherwise(d)
        body = _framed("d", d.cast("string"))
    elif isinstance(dtype, T.TimestampType):
        # An instant: microseconds since the epoch, independent of the session time zone.
        body = _framed("t", F.unix_micros(c).cast("string"))
    elif isinstance(dtype, T.TimestampNTZType):
        # A wall-clock value: Spark prints it canonically, to the microsecond, with no zone.
        body = _framed("w", c.cast("string"))
    elif isinstance(dtype, T.DateType):
        body = _framed("D", F.unix_date(c).cast("string"))
    elif isinstance(dtype, T.BinaryType):
        body = _framed("b", F.hex(c))
    elif isinstance(dtype, T.ArrayType):
        inner = F.transform(c, lambda x: canonical_value(x, dtype.elementType, normalize))
        body = F.concat(F.lit("a"), F.size(c).cast("string"), F.lit("["), F.array_join(inner, ""), F.lit("]"))
    elif isinstance(dtype, T.MapType):
        entries = F.array_sort(
            F.transform(
                F.map_entries(c),
                lambda e: F.concat(
                    canonical_value(e["key"], dtype.keyType, normalize),
                    canonical_value(e["value"], dtype.valueType, normalize),
                ),
            )
        )
        body = F.concat(F.lit("m"), F.size(c).cast("string"), F.lit("["), F.array_join(entries, ""), F.lit("]"))
    elif isinstance(dtype, T.StructType):
        parts = [
            F.concat(_framed("f", F.lit(f.name)), canonical_value(c[f.name], f.dataType, normalize))
            for f in sorted(dtype.fields, key=lambda f: f.name)
        ]
        body = F.concat(F.lit("r{"), *parts, F.lit("}")) if parts else F.lit("r{}")
    else:
        # Integral, boolean and decimal values print exactly and never contain ':'.
        body = _framed("v", c.cast("string"))
    return F.when(c.isNull(), F.lit("n")).otherwise(body)


def canonical_row(df: DataFrame, columns: list[str] | None = None, normalize: bool = True) -> Column:
    """Canonical text of the named columns, taken in name order so column order never matters."""
    names = sorted(columns if columns is not None else df.columns)
    fields = {f.name: f.dataType for f in df.schema.fields}
    parts = [F.concat(_framed("c", F.lit(n)), canonical_value(F.col(n), fields[n], normalize)) for n in names]
    return F.concat(*parts) if parts else F.lit("")


def typed_fingerprint(df: DataFrame, columns: list[str] | None = None) -> Column:
    """SHA-256 hex of the canonical text: equal exactly when the rows are equal null-safely."""
    return F.sha2(canonical_row(df, columns, normalize=True), 256)

