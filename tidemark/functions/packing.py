"""The caret-packed text form of an index line: ``<line>^<hash>``.

A record may itself contain carets, so the hash is always the text after the **last**
caret. Records are never parsed as CSV: quotes are data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CARET = "^"

#: A signed 64-bit decimal: optional minus sign, then 1 to 19 digits (range checked apart).
SIGNED_DECIMAL = r"^-?[0-9]{1,19}$"


def pack(line: Column | str = "line", fingerprint: Column | str = "fingerprint") -> Column:
    lc = F.col(line) if isinstance(line, str) else line
    fc = F.col(fingerprint) if isinstance(fingerprint, str) else fingerprint
    return F.concat(lc, F.lit(CARET), fc.cast("string"))


def has_caret(packed: Column | str = "packed") -> Column:
    c = F.col(packed) if isinstance(packed, str) else packed
    return F.instr(c, CARET) > 0


def packed_tail(packed: Column | str = "packed") -> Column:
    """Text after the last caret (the whole value when there is none)."""
    c = F.col(packed) if isinstance(packed, str) else packed
    return F.substring_index(c, CARET, -1)


def packed_record(packed: Column | str = "packed") -> Column:
    """Text before the last caret; null when there is no caret."""
    c = F.col(packed) if isinstance(packed, str) else packed
    head_len = F.length(c) - F.length(packed_tail(c)) - F.lit(1)
    return F.when(has_caret(c), F.substring(c, F.lit(1), head_len))


def packed_hash(packed: Column | str = "packed") -> Column:
    """The tail read as a signed 64-bit decimal; null when absent, malformed or out of range."""
    c = F.col(packed) if isinstance(packed, str) else packed
    tail = packed_tail(c)
    return F.when(has_caret(c) & tail.rlike(SIGNED_DECIMAL), tail.try_cast("bigint"))
