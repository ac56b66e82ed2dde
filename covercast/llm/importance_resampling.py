"""Drawing documents whose word runs are distributed like those of a target corpus.

Every run of words (a feature) falls into a bucket by its CRC-32. A bucket's gain
is the log ratio of its shares in the target and in the corpus. A document weighs
as much as the gains of its features, and adding Gumbel noise to the weights turns
"the highest scores" into a weighted draw without replacement.

A text is scanned once: its words are joined by single spaces, and the CRC of
everything up to each word's end is stored. CRCs are linear over GF(2), so the CRC
of any run follows from the two prefixes at its ends: shift the shorter prefix over
the run's bytes, as if zeros followed it, and it cancels out of the longer one.
"""

from __future__ import annotations

import math
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covercast.llm.tables import written
from covercast.llm.words import LOWER, NOT_ALNUM, Words, find_words, text_slices
from covercast.operators.order import numbered
from covercast.session import ship_package

POLYNOMIAL = 0xEDB88320  # CRC-32, lowest bit first


def _byte_steps() -> np.ndarray:
    """What a zero byte makes of a CRC register, for each value of its lowest byte."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, step >> 1 ^ np.uint32(POLYNOMIAL), step >> 1).astype(np.uint32)
    return step


def _doublings(count: int) -> list[np.ndarray]:
    """Tables for shifts over 1, 2, 4, ... zero bytes: the result for each value of each register byte."""
    bytes_alone = np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], np.uint32)
    tables = [_byte_steps()[bytes_alone & 255] ^ bytes_alone >> 8]
    while len(tables) < count:
        tables.append(_through(tables[-1], tables[-1]))
    return tables


def _through(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


_SHIFTS = _doublings(40)


def shifted(crc: np.ndarray, zeros: np.ndarray) -> np.ndarray:
    """Each CRC's part in the CRC of a text that goes on for so many more bytes."""
    crc = crc.copy()
    for k in range(int(zeros.max(initial=0)).bit_length()):
        at = np.flatnonzero(zeros >> k & 1)
        crc[at] = _through(_SHIFTS[k], crc[at])
    return crc


def run_crcs(words: Words, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """The text and the CRC-32 of every run of 1 to ``longest`` words, joined by single spaces."""
    joined, at, size = words.joined()
    ends, begin = np.empty(len(at), np.uint32), 0
    for i, word in enumerate(joined[:-1].tobytes().split(b" ") if len(at) else []):
        ends[i] = end = crc32(word, begin)
        begin = crc32(b" ", end)
    space = np.uint32(crc32(b" "))
    begins = np.concatenate([[np.uint32(0)], _through(_SHIFTS[0], ends[:-1]) ^ space]) if len(at) else ends
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    texts, crcs = [], []
    for n in range(1, longest + 1):
        first = np.arange(max(0, len(at) - n + 1))
        first = first[text[first] == text[first + n - 1]]
        last = first + n - 1
        texts.append(text[first])
        crcs.append(ends[last] ^ shifted(begins[first], at[last] + size[last] - at[first]))
    return np.concatenate(texts), np.concatenate(crcs)


def _features(longest: int, buckets: int):
    kind = np.uint16 if buckets <= 1 << 16 else np.uint32

    def run(batches):
        for batch in text_slices(batches):
            words = find_words(batch.column("text"), NOT_ALNUM, LOWER)
            text, crc = run_crcs(words, longest)
            bucket = (crc % np.uint32(buckets)).astype(kind)[np.argsort(text, kind="stable")]
            n = np.bincount(text, minlength=batch.num_rows)
            ends = np.insert(np.cumsum(n) * bucket.itemsize, 0, 0)
            packed = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(n), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(bucket)]
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words.counts), pa.array(n), packed.cast(pa.binary())],
                ["doc_id", "n_words", "n_features", "buckets"],
            )

    return kind, run


def _counted(kind, buckets: int):
    """How often each bucket occurs in a partition."""

    def run(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in batch.column("buckets"):
                total += np.bincount(np.frombuffer(packed.as_buffer(), kind), minlength=buckets)
        at = np.flatnonzero(total)
        for i in range(0, len(at), 100_000):
            part = at[i : i + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(total[part])], ["bucket", "n"])

    return run


def _weights(kind, gains_sent):
    def run(batches):
        for batch in batches:
            weight = [int(gains_sent.value[np.frombuffer(x.as_buffer(), kind)].sum()) for x in batch.column("buckets")]
            kept = batch.drop_columns(["buckets"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(weight, pa.int64())], [*kept.schema.names, "weight"])

    return run


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed shares in target and corpus, rounded down."""
    n, s, t = float(len(corpus)), float(corpus.sum()), float(target.sum())
    pairs = zip(corpus.tolist(), target.tolist(), strict=True)
    return np.array([math.floor(1000 * math.log((b + 1) * (s + n) / ((a + 1) * (t + n)))) for a, b in pairs], np.int64)


def importance_resampling(
    docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000,
    least_words: int = 20, seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` of the documents of ``least_words`` or more so that they resemble ``target``.

    Both tables have ``text``, ``docs`` also ``doc_id``; other columns are not read.
    Words are ASCII letters (in lower case) and digits and all other characters;
    features are runs of up to ``longest`` of them. Returns ``doc_id``, ``n_words``, ``n_features``, ``weight``,
    ``score`` and ``rank`` (from 1; null if not drawn) for every row. The noise depends on ``seed`` and the id
    only, so a draw can be repeated. Ties go to the smaller id. Null and empty texts
    have no features and weigh 0. Rows with equal ids get equal noise; a null id's is that of an empty id.
    Without target texts, all gains favour what is rare in the corpus.

    What reaches Spark's driver is one number for each bucket. Documents are ranked
    over sorted ranges, so no task sees them all.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind, features = _features(longest, buckets)
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_features long"

    def stored(texts: DataFrame, name: str) -> tuple[DataFrame, np.ndarray]:
        found = written(texts.mapInArrow(features, f"{schema}, buckets binary"), name)
        sums = found.select("buckets").mapInArrow(_counted(kind, buckets), "bucket long, n long")
        sums = sums.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
        total = np.zeros(buckets, np.int64)
        total[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
        return found, total

    found, corpus = stored(docs.select("doc_id", "text"), "features")
    kind_of_id = docs.schema["doc_id"].dataType
    _, wanted = stored(target.select(F.lit(None).cast(kind_of_id).alias("doc_id"), "text"), "target-features")
    gains = spark.sparkContext.broadcast(bucket_gains(corpus, wanted))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    scored = found.mapInArrow(_weights(kind, gains), f"{schema}, weight long").withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))
    )
    short = F.col("n_words") < least_words
    drawn = found.filter(~short).count() * percent // 100
    ranked = numbered(scored, [short, F.col("score").desc(), F.col("doc_id").asc_nulls_last()], "rank")
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
