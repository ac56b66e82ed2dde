"""The corpus operators applied to whole tables: functions of ``(spark, root)``.

``root`` holds the tables as ``<name>.parquet``. Tokenizer files come from the
folder in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covercast.llm.decontamination import contained_items
from covercast.llm.importance_resampling import importance_resampling
from covercast.llm.license_scan import license_matches
from covercast.llm.ngram_join import ngram_jaccard_classes
from covercast.llm.quality_classifier import fit_quality_classifier, quality_scores
from covercast.llm.quality_rules import quality_rules
from covercast.llm.sentencepiece_bpe import encode_and_decode
from covercast.llm.simhash import near_duplicate_components
from covercast.llm.substring_dedup import remove_repeated_passages
from covercast.llm.suffix_tree import fit_suffix_tree, suffix_tree_scores
from covercast.llm.tables import read
from covercast.llm.token_counts import token_counts
from covercast.session import new_run_dir

TOKEN_LIMIT = 1024


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(folds: int) -> Column:
    """True for the fold of documents that models never learn from; false for null ids."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    return F.coalesce(fold == 1, F.lit(False))


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text measures of every document, and whether certified quality rules keep it."""
    return quality_rules(read(spark, root, "documents"), read(spark, root, "labels"))


def document_language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log10 probability under a suffix tree and under word frequencies."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    tree, vocabulary = fit_suffix_tree(docs.filter(~held_out(5)))
    return suffix_tree_scores(docs, tree, vocabulary).select(
        "doc_id", held_out(5).alias("held_out"), "n_tokens", "n_known",
        F.lit(tree.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, counted through a new cache, and whether they pass the limit."""
    counts = token_counts(
        read(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), new_run_dir(spark, "token-cache")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    matches = F.col("matches")
    phrases = F.filter(matches, lambda m: m["exact"])
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(found["label"])), ",")
    return license_matches(read(spark, root, "documents")).select(
        "doc_id", "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["first_word"]).alias("first_word"),
        F.array_max(phrases["first_word"]).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["score"]), F.lit(0.0)).alias("score"),
        "matches",
    )


def document_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that repeat earlier passages, and a digest of the rest."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    kept = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score from a classifier that never saw the held-out fold."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    scored = quality_scores(docs, fit_quality_classifier(docs, fit_labels(spark, root)))
    return scored.select(
        "doc_id", held_out(3).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def fit_labels(spark: SparkSession, root: str) -> DataFrame:
    """The quality labels outside the held-out fold."""
    return read(spark, root, "labels").filter(~held_out(3)).select("doc_id", "quality")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's sentencepiece ids and of the text they decode to."""
    pieces = encode_and_decode(read(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return pieces.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates."""
    return near_duplicate_components(read(spark, root, "documents"), shingle=4, distance=4)


def document_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of it that they hold."""
    return contained_items(read(spark, root, "documents"), read(spark, root, "benchmark"))


def document_target_resampling(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words resemble those of the benchmark."""
    drawn = importance_resampling(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def document_ngram_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every document's class of documents with which it shares most of its five-word runs."""
    return ngram_jaccard_classes(read(spark, root, "documents"))
