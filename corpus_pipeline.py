"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, written as Parquet in between:

1. documents that break the quality rules go;
2. of each group of near-duplicates, the document with the smallest id stays;
3. passages of 100 bytes or more that already stood in an earlier document are cut out of the texts;
4. the texts are tokenised and packed into sequences of fixed length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import packing, quality_rules, simhash, suffix_dedup
from tidemark.llm.queries import END_ID, SEQUENCE_LENGTH, read, tokenizer_file
from tidemark.llm.shared import small_batches, stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def columns_of(spark: SparkSession, docs: DataFrame) -> DataFrame:
    small_batches(spark)
    return docs.select(COLUMNS)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality_rules.keep_good(columns_of(spark, docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.keep_first(columns_of(spark, docs))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Whole characters only; ``n_chars`` follows the text. A document made up of repeats stays with an empty text."""
    cut = suffix_dedup.remove_repeats(columns_of(spark, docs)).withColumn("text", suffix_dedup.readable(F.col("cut.kept")))
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack_documents(columns_of(spark, docs), tokenizer_file("byte_bpe_50k.json").decode(), END_ID, SEQUENCE_LENGTH)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the last one's result."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
