"""A training corpus from raw documents, in five stages.

Each stage is a function of ``(spark, docs, root)`` that returns a DataFrame. It is
written to the shared folder and read again as the next stage's documents, so a
stage never repeats its predecessors' work and a lost executor costs one stage.
All stages but the last return the columns of ``docs``; the last one adds token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covercast.llm.decontamination import without_contained_items
from covercast.llm.quality_classifier import fit_quality_classifier, quality_scores
from covercast.llm.queries import fit_labels, tokenizer_file
from covercast.llm.sentencepiece_bpe import encode_and_decode
from covercast.llm.simhash import near_duplicate_components
from covercast.llm.substring_dedup import remove_repeated_passages
from covercast.llm.tables import read, written


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    network = fit_quality_classifier(docs, fit_labels(spark, root))
    return quality_scores(docs, network).filter("score >= 0.5").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id.

    Rows are told apart by a stored key, so ids may repeat or be null. Null ids come last.
    """
    keyed = written(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed-documents")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.col("_row").alias("row"))
    groups = near_duplicate_components(keyed.select(row.alias("doc_id"), "text"), shingle=4, distance=4)
    copies = groups.filter("doc_id.row <> component_id.row").select(F.col("doc_id.row").alias("_row"))
    return keyed.join(copies.hint("shuffle_hash"), "_row", "left_anti").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that stand in an earlier document; documents with no words left go."""
    left = remove_repeated_passages(docs).filter("n_removed = 0 OR n_removed < n_words")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_contained_items(docs, read(spark, root, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, with the text they decode to."""
    return encode_and_decode(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", good_documents),
    ("simhash near-dedup", one_of_each_group),
    ("substring dedup", without_repeated_passages),
    ("benchmark decontamination", without_benchmark_items),
    ("sentencepiece encoding", encoded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
