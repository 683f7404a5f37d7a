"""The operators of this package over a folder of tables, each with its production settings.

Every function reads whole tables of ``source_dir`` and returns one row per document, page or result; long outputs
such as token ids and texts are given as digests. Tokenizer files are looked up in ``tokenizer_dir``, by default the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    bpe, html_template, line_dedup, neighbours, packing, quality_rules, sharding, simhash, suffix_dedup, token_counts,
    url_filter,
)
from tidemark.llm.shared import small_batches
from tidemark.llm.url_filter import UrlRule
from tidemark.session import run_folder

SEQUENCE_LENGTH = 1024
END_ID = 2
TOKEN_LIMIT = 4096
URL_RULES = [
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
]


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    small_batches(spark)
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> bytes:
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def run_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    found = simhash.near_duplicates(read(spark, source_dir, "documents").select("doc_id", "text"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def run_encode_and_decode(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    tokenizer = tokenizer_file("word_bpe_49k.json", tokenizer_dir).decode()
    docs = read(spark, source_dir, "documents").select("doc_id", bpe.encode_and_decode("text", tokenizer).alias("e"))
    return docs.select(
        "doc_id", "e.n_tokens", F.sha2("e.ids", 256).alias("ids_sha256"), F.sha2("e.decoded", 256).alias("decoded_sha256")
    )


def run_hilbert_shards(spark: SparkSession, source_dir: str, shards: int = 8) -> DataFrame:
    docs = read(spark, source_dir, "documents")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", "lang", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.shard_rows(rows, "doc_id", ["source", "lang", "size"], shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def run_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    pages = read(spark, source_dir, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def run_packing(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    tokenizer = tokenizer_file("byte_bpe_50k.json", tokenizer_dir).decode()
    placed = packing.pack_documents(read(spark, source_dir, "documents"), tokenizer, END_ID, SEQUENCE_LENGTH)
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def run_token_counts(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    model = tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    text = F.col("text")
    docs = read(spark, source_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.token_count(text, model).alias("n_tokens"),
    )
    return docs.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def run_quality_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    ledger = quality_rules.rule_ledger(read(spark, source_dir, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes(quality_rules.BASE)).alias("base_failed"),
        quality_rules.passes(quality_rules.STANDARD).alias("kept"), "failed",
    )


def run_suffix_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    docs = suffix_dedup.remove_repeats(read(spark, source_dir, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "cut.n_removed", "cut.n_spans",
        F.sha2("cut.kept", 256).alias("kept_sha256"),
    )


def run_article_text(spark: SparkSession, source_dir: str) -> DataFrame:
    return html_template.extract_articles(read(spark, source_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def run_nearest_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    vectors = read(spark, source_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors.filter("vec_id % 20 = 0"), vectors)


def run_line_dedup(spark: SparkSession, source_dir: str, loads: int = 2) -> DataFrame:
    """Feeds the documents to a new index in ``loads`` parts, as they would arrive over time, then cleans them all."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    index = line_dedup.LineIndex(spark, run_folder(spark, "line-index"))
    for load in range(loads):
        index.insert(docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(loads)) == load))
    return index.clean(docs).select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("lines.kept", 256).alias("kept_sha256"))
