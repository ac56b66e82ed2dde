"""Token counts with a stored cache keyed by content and tokenizer digests.

A text's count depends only on its bytes and on the tokenizer file, so counts
are stored under both digests. A run joins its texts with the store, encodes one
copy of each text that is missing, and appends the new counts.
"""

from __future__ import annotations

import hashlib
import json
import os
import re

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covercast.llm.words import text_slices
from covercast.session import ship_package

STORE = "content binary, tokenizer string, n_tokens long"
#: Where byte-level pre-tokenizers always split: before white space that follows another character.
_BREAK = re.compile(r"(?<=\S)(?=[ \t-\r])")
_SEEN_LIMIT = 400_000
_seen: dict[str, dict[str, int]] = {}


def _encoder(model: bytes, digest: str):
    """A function from texts to their token counts.

    Byte-level tokenizers that split at white space encode each part of a text
    on its own. Counts of parts seen lately are remembered, so the library
    encodes a frequent word once, not at each occurrence. Other tokenizers, and
    texts that hold a special token's string, are encoded whole.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    spec = json.loads(model)
    split = spec.get("pre_tokenizer") or {}
    by_part = (
        split.get("type") == "ByteLevel"
        and split.get("use_regex", True)
        and not split.get("add_prefix_space")
        and not spec.get("normalizer")
    )
    special = [x["content"] for x in spec.get("added_tokens") or []]
    seen = _seen.setdefault(digest, {})

    def encode(texts: list[str]) -> list[int]:
        return [len(x) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(text: str) -> int:
        if not by_part or any(x in text for x in special):
            return encode([text])[0]
        parts = _BREAK.split(text)
        new = list({x for x in parts if x not in seen})
        if len(seen) + len(new) > _SEEN_LIMIT:
            seen.clear()
            new = list(set(parts))
        seen.update(zip(new, encode(new), strict=True))
        return sum(map(seen.__getitem__, parts))

    return count


def _count(model_sent, digest: str):
    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        count = _encoder(model_sent.value, digest)
        for batch in text_slices(batches):
            n = [count(x) for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("content"), pa.array(n, pa.int64())], ["content", "n_tokens"])

    return run


def _stored(spark: SparkSession, cache: str, digest: str) -> DataFrame:
    """Counts stored for one tokenizer; one row for each content, also if runs stored it twice."""
    try:
        rows = spark.read.schema(STORE).parquet(cache)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], STORE)
    return rows.filter(F.col("tokenizer") == digest).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def token_counts(docs: DataFrame, tokenizer_file: str, cache: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every text, by a ``tokenizers`` JSON file.

    ``cache`` is a folder all executors share; it is made if missing and only
    ever appended to. No begin, end or padding tokens are added and nothing is
    truncated. Null texts count as empty, which has no tokens.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, "rb") as f:
        model = f.read()
    digest = hashlib.sha256(model).hexdigest()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "content", F.unhex(F.sha2("text", 256))
    )
    misses = (
        texts.select("content", "text")
        .join(_stored(spark, cache, digest), "content", "left_anti")
        .groupBy("content")
        .agg(F.first("text").alias("text"))
    )
    (
        misses.mapInArrow(_count(spark.sparkContext.broadcast(model), digest), "content binary, n_tokens long")
        .select("content", F.lit(digest).alias("tokenizer"), "n_tokens")
        .write.mode("append")
        .parquet(cache)
    )
    return texts.select("doc_id", "content", F.octet_length("text").cast("long").alias("n_bytes")).join(
        _stored(spark, cache, digest), "content"
    ).select("doc_id", "n_bytes", "n_tokens")
