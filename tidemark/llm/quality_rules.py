"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements and one bit per failed rule, so
that any policy, a named set of rules, is applied later with one bitwise test, and the effect of leaving a rule
out (an ablation) is a count over the ledger instead of another pass over the texts.

Words are runs of anything but ASCII white space; a line is what lies between two ``\\n``.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """``fails`` is a condition over the measurements; ``bit`` never changes once a ledger has been stored."""

    name: str
    bit: int
    fails: str


#: Ratios are written as products, so that no document divides by zero.
RULES = (
    Rule("too_short", 0, "n_words < 50"),
    Rule("repeats_itself", 1, "100 * n_repeat_words > 50 * n_words"),
    Rule("too_many_symbols", 2, "10 * n_symbols > n_words"),
    Rule("repeats_lines", 3, "2 * n_dup_lines > n_lines"),
    Rule("odd_word_length", 4, "word_chars < 2 * n_words or word_chars > 15 * n_words"),
)


@dataclass(frozen=True)
class Policy:
    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        bits = {r.name: r.bit for r in RULES}
        return sum(1 << bits[name] for name in self.rules)


BASE = Policy("base", ("too_short", "repeats_itself"))
STANDARD = Policy("standard-1", tuple(r.name for r in RULES))


def measure(text: str | None) -> tuple[int, ...]:
    """The :data:`MEASURES` of one text; a null or empty one has no word and one line."""
    text = text or ""
    words = text.encode().split()
    n_repeat = 0
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    if len(times) < len(windows):
        repeated = bytearray(len(words))
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeated[i : i + 3] = b"\1\1\1"
        n_repeat = sum(repeated)
    lines = text.split("\n")
    worded = [line for line in lines if line.strip(BLANKS)]
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        len(lines),
        len(worded) - len(set(worded)),
        n_repeat,
    )


@F.arrow_udf(T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))
def _measures(texts: pa.Array) -> pa.Array:
    columns = zip(*(measure(t.as_py()) for t in texts)) if len(texts) else [[]] * len(MEASURES)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(MEASURES))


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the measurements and ``failed``, a bitmask of the rules it fails."""
    measured = docs.select(F.col(id_col), _measures(F.col(text_col)).alias("_m")).select(id_col, "_m.*")
    failed = sum((F.when(F.expr(r.fails), F.lit(1 << r.bit)).otherwise(0) for r in RULES), F.lit(0))
    return measured.withColumn("failed", failed.cast("long"))


def passes(policy: Policy, failed: Column | str = "failed") -> Column:
    """True where a ledger's row fails no rule of ``policy``."""
    failed = F.col(failed) if isinstance(failed, str) else failed
    return failed.bitwiseAND(F.lit(policy.mask)) == 0


def ablations(ledger: DataFrame, policy: Policy) -> DataFrame:
    """For each rule of ``policy``: how many documents fail it, and how many would stay only without it.

    A document that fails several rules stays out whichever one is left out. Rules come in the policy's order;
    an empty ledger gives zeros.
    """
    hit = F.col("failed").bitwiseAND(F.lit(policy.mask))
    bits = {r.name: 1 << r.bit for r in RULES}
    counts = ledger.select(hit.alias("hit")).agg(
        *(F.count_if(F.col("hit").bitwiseAND(F.lit(bits[n])) != 0).alias(f"f_{n}") for n in policy.rules),
        *(F.count_if(F.col("hit") == bits[n]).alias(f"o_{n}") for n in policy.rules),
    )
    rows = F.array(
        *(F.struct(F.lit(n).alias("rule"), F.col(f"f_{n}").alias("n_failed"), F.col(f"o_{n}").alias("n_only_this"))
          for n in policy.rules)
    )
    return counts.select(F.inline(rows))


def keep_good(docs: DataFrame, policy: Policy = STANDARD, text_col: str = "text") -> DataFrame:
    """The documents that pass ``policy``, with all their columns."""
    m = _measures(F.col(text_col))
    failed = sum((F.when(F.expr(_over(r.fails, "_measures")), F.lit(1 << r.bit)).otherwise(0) for r in RULES), F.lit(0))
    return docs.withColumn("_measures", m).filter(passes(policy, failed)).drop("_measures")


def _over(condition: str, struct: str) -> str:
    for name in MEASURES:
        condition = condition.replace(name, f"{struct}.{name}")
    return condition
