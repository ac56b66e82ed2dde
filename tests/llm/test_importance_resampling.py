"""Resampling towards a target, against a plain recount with the library's CRC of each run."""

import hashlib
import math
import re
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
import pyarrow as pa

from covercast.llm.importance_resampling import importance_resampling, run_crcs, shifted
from covercast.llm.words import LOWER, NOT_ALNUM, find_words


def plain_words(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def runs(words, longest):
    return [" ".join(words[i : i + n]).encode() for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@given(st.binary(max_size=40), st.binary(max_size=3000))
def test_shifted_prefix_cancels_out_of_the_whole(head, tail):
    shift = shifted(np.array([crc32(head)], np.uint32), np.array([len(tail)]))
    assert int(shift[0]) ^ crc32(head + tail) == crc32(tail)


def test_runs_have_the_crc_of_their_bytes(texts):
    text, crc = run_crcs(find_words(pa.array(texts), NOT_ALNUM, LOWER), 3)
    found = sorted(zip(text.tolist(), crc.tolist(), strict=True))
    assert found == sorted((i, crc32(x)) for i, t in enumerate(texts) for x in runs(plain_words(t), 3))


def plain_draw(texts, target, percent, longest, buckets, least_words, seed):
    features = [[crc32(x) % buckets for x in runs(plain_words(t), longest)] for t in texts]
    s, t = (np.bincount(np.array(sum(x, []), int), minlength=buckets) for x in
            (features, [[crc32(x) % buckets for x in runs(plain_words(t), longest)] for t in target]))
    gain = [math.floor(1000 * math.log((b + 1) * (s.sum() + buckets) / ((a + 1) * (t.sum() + buckets)))) for a, b in zip(s, t, strict=True)]
    rows = {}
    for i, f in enumerate(features):
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[x] for x in f)
        rows[i] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = [i for i in rows if len(plain_words(texts[i])) >= least_words]
    able.sort(key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(able[: len(able) * percent // 100], 1):
        rows[i][3] = rank
    return rows


@pytest.mark.parametrize(("longest", "percent", "buckets"), [(1, 10, 10_000), (2, 50, 97), (3, 100, 70_000)])
def test_equals_a_plain_draw(spark, docs, texts, longest, percent, buckets):
    target = texts[5:9] + [None]
    found = importance_resampling(
        docs, spark.createDataFrame([(x,) for x in target], "text string"), percent, longest, buckets
    ).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in found} == plain_draw(
        texts, target, percent, longest, buckets, 20, 2024
    )


def test_odd_and_empty_tables(spark, odd_docs):
    found = importance_resampling(odd_docs, odd_docs.select("text"), percent=100).collect()
    assert len(found) == odd_docs.count()
    ranks = sorted(r.rank for r in found if r.rank)
    assert ranks == list(range(1, len(ranks) + 1))
    assert all((r.rank is None) == (r.n_words < 20) for r in found)
    assert importance_resampling(odd_docs.limit(0), odd_docs.select("text")).count() == 0
    assert importance_resampling(odd_docs, odd_docs.select("text").limit(0)).count() == len(found)
