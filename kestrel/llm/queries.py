"""The corpus operators applied to the tables of a folder, each as ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.decontamination import benchmark_leaks
from kestrel.llm.html_text import extract_text
from kestrel.llm.license_scan import license_spans
from kestrel.llm.line_dedup import dedup_lines
from kestrel.llm.packing import pack_documents
from kestrel.llm.pii_surrogates import replace_personal_data
from kestrel.llm.quality_rules import quality_verdicts
from kestrel.llm.sharding import assign_shards
from kestrel.llm.simhash_dedup import near_duplicates
from kestrel.llm.token_alignment import token_links
from kestrel.llm.weak_labels import quality_scores
from kestrel.llm.whitening import whitened
from kestrel.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"

#: Setting with the key that surrogates depend on; without it each run draws its own.
SURROGATE_KEY = "spark.kestrel.surrogateKey"


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its token ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, less the lines that repeat an earlier line of the corpus."""
    return dedup_lines(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality_verdicts(read_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    return near_duplicates(read_table(spark, folder, "documents"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of the item they hold."""
    return benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is good text, from heuristics alone."""
    return quality_scores(read_table(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document names a licence and where, and the labels of all licence notices in it."""
    labels = "array_join(array_sort(array_distinct(transform({}, s -> s.label))), ',')"
    spans = license_spans(read_table(spark, folder, "documents")).withColumn("named", F.expr("filter(spans, s -> s.phrase)"))
    return spans.selectExpr(
        "doc_id", "n_words", "cast(size(named) as bigint) as n_base", "array_min(transform(named, s -> s.first_word)) as first_word",
        "array_max(transform(named, s -> s.first_word)) as last_word", labels.format("named") + " as base_labels",
        labels.format("spans") + " as labels", "coalesce(array_max(transform(spans, s -> s.score)), 0D) as score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, folder, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced."""
    key = spark.conf.get(SURROGATE_KEY, None) or secrets.token_hex(32)
    return replace_personal_data(read_table(spark, folder, "documents"), key)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding along the four leading components of all of them."""
    return whitened(read_table(spark, folder, "embeddings"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, its place there, and the size and checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(docs).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                      F.lit(None).cast("int").alias("grown_shard"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level tokenizer and of a sentencepiece model link in every document."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return token_links(read_table(spark, folder, "documents"), *files)
