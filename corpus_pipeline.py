"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is
written as a table and read again as the documents of the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.llm.decontamination import benchmark_leaks
from kestrel.llm.line_dedup import dedup_lines
from kestrel.llm.packing import pack_documents
from kestrel.llm.quality_rules import quality_verdicts
from kestrel.llm.queries import tokenizer_path
from kestrel.llm.simhash_dedup import near_duplicates
from kestrel.llm.store import stored
from kestrel.session import prepare
from kestrel.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    prepare(spark)
    rejected = quality_verdicts(docs).where("not kept").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that an earlier document or line has."""
    prepare(spark)
    return dedup_lines(docs).select(docs.columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest id."""
    prepare(spark)
    repeats = near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(repeats, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    prepare(spark)
    leaks = benchmark_leaks(docs, read_table(spark, folder, "benchmark")).select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of documents that fill the training sequences."""
    prepare(spark)
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", remove_repeated_lines),
    ("near-duplicates", keep_one_near_duplicate),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
