"""Near duplicates by SimHash fingerprints, found with vantage-point trees.

A tree node splits fingerprints by their Hamming distance to a vantage point.
Each fingerprint has one home leaf. By the triangle inequality, fingerprints
within ``radius`` bits of it can lie across a split only if it is that close to
the boundary, so it also visits the leaves beyond such boundaries. Leaves are
shards: each compares the fingerprints in it.

The wider the radius, the more leaves are visited, and with any radius above
zero visits grow faster than the corpus. So the bits are cut into six parts, and
there is a tree for each two of them: fingerprints that differ in four bits or
fewer agree in two parts at least, and that tree brings them together without
any visits. A leaf then compares only fingerprints that agree in its two parts,
about one in two million of unrelated ones.

The trees are fitted on a bounded sample, which affects speed only. Equal
fingerprints are compared once, and each shard reports its links as a forest,
so a large group of near copies yields about one link for each member.
"""

from __future__ import annotations

from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covercast.llm.components import connected_components
from covercast.llm.tables import written
from covercast.llm.words import LOWER, find_words, text_slices
from covercast.session import ship_package

SEED = 42
LEAF = 8000
MAX_DEPTH = 14
SAMPLE_PER_LEAF = 32
CUTS = (0, 11, 22, 33, 44, 54, 64)
#: The bits that each tree looks at: two of six parts.
PARTS = tuple(np.uint64(a | b) for a, b in combinations([2**end - 2**start for start, end in pairwise(CUTS)], 2))


def _fingerprints(shingle: int):
    def run(batches):
        for batch in text_slices(batches):
            words = find_words(batch.column("text"), fold=LOWER)
            joined, at, size = words.joined()
            joined = joined.tobytes()
            counts = words.counts
            n = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
            begin = np.cumsum(n) - n
            first = np.arange(n.sum()) - np.repeat(begin, n) + np.repeat(words.first[:-1], n)
            last = np.minimum(first + shingle, np.repeat(words.first[1:], n)) - 1
            digest, seed = xxhash.xxh64_intdigest, SEED
            hashes = np.fromiter(
                (digest(joined[a:b], seed) for a, b in zip(at[first].tolist(), (at + size)[last].tolist(), strict=True)),
                np.uint64, len(first),
            )
            out = np.zeros(len(n), np.uint64)
            if len(hashes):
                bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                has = np.flatnonzero(n)
                ones = np.add.reduceat(bits, begin[has], axis=0, dtype=np.int32)
                packed = np.packbits(2 * ones > n[has, None], axis=1, bitorder="little")
                out[has] = packed.view(np.uint64).ravel()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out.view(np.int64))], ["doc_id", "bits"])

    return run


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and the 64 ``bits`` of each text's fingerprint, as a signed number.

    A bit is set if more than half of the text's shingle hashes have it.
    A text of fewer words than a shingle is one shingle; without words its
    fingerprint is zero.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_fingerprints(shingle), f"doc_id {kind}, bits long")


def fit_tree(sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Vantage point and radius of each inner node; node i has the children 2i + 1 and 2i + 2."""
    points, radii = np.zeros(2**depth - 1, np.uint64), np.full(2**depth - 1, 31)
    members = {0: sample}
    for node in range(2**depth - 1):
        own = members.pop(node)
        if len(own):
            points[node] = own[0]
            far = np.bitwise_count(own ^ own[0]).astype(int)
            radii[node] = np.median(far[1:]) if len(own) > 1 else 31
            inner = far <= radii[node]
            members[2 * node + 1], members[2 * node + 2] = own[inner], own[~inner]
        else:
            members[2 * node + 1] = members[2 * node + 2] = own
    return points, radii


def route(bits: np.ndarray, tree: tuple[np.ndarray, np.ndarray], radius: int):
    """(index, leaf, is home) for each leaf that a fingerprint lives in or visits.

    Of two leaves with a possible pair, only one is visited by the other's
    member: a split sends visitors from its outer to its inner side.
    """
    points, radii = tree
    index, node, home = np.arange(len(bits)), np.zeros(len(bits), np.int64), np.ones(len(bits), bool)
    for _ in range(int(np.log2(len(points) + 1))):
        far = np.bitwise_count(bits[index] ^ points[node]).astype(int)
        inner = far <= radii[node]
        to_inner = np.where(home, inner | (far <= radii[node] + radius), far <= radii[node] + radius)
        to_outer = np.where(home, ~inner, far > radii[node] - radius)
        node = np.concatenate([2 * node[to_inner] + 1, 2 * node[to_outer] + 2])
        index, home = (
            np.concatenate([index[to_inner], index[to_outer]]),
            np.concatenate([(home & inner)[to_inner], home[to_outer]]),
        )
    return index, node, home


def part_radius(distance: int) -> int:
    """The most bits in which fingerprints ``distance`` bits apart differ in the two parts where they differ least.

    If these two differ in r bits, each of the other four differs in half of r, rounded up, or more."""
    return max(r for r in range(distance + 1) if r + 4 * -(-r // 2) <= distance)


def _routed(trees_sent, radius: int):
    def run(batches):
        for batch in batches:
            for i in range(0, batch.num_rows, 5000):
                bits = batch.column("bits").slice(i, 5000).to_numpy(False)
                for part, tree in enumerate(trees_sent.value):
                    index, leaf, _ = route(bits.view(np.uint64) & PARTS[part], tree, radius)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(bits[index]), pa.array(leaf * len(PARTS) + part)], ["bits", "leaf"]
                    )

    return run


def forest(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same of ``n`` nodes as the pairs (a, b), one for each node but a group's smallest."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        np.minimum.at(new, label[a], least)
        np.minimum.at(new, label[b], least)
        new = new[new]
        if (new == label).all():
            node = np.flatnonzero(label != np.arange(n))
            return node, label[node]
        label = new


def near_pairs(bits: np.ndarray, key: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links, as a forest, between the positions of ``bits`` with equal ``key`` and at most ``distance`` bits apart."""
    order = np.argsort(key)
    bits, key = bits[order], key[order]
    a = b = np.zeros(0, np.int64)
    found, n_found = [], 0
    first, step = np.arange(len(bits)), 0
    while len(first):  # compare each with the next, then the one after, for as long as the key is the same
        step += 1
        first = first[: np.searchsorted(first, len(bits) - step)]
        first = first[key[first] == key[first + step]]
        near = first[np.bitwise_count(bits[first] ^ bits[first + step]) <= distance]
        found.append((near, near + step))
        n_found += len(near)
        if n_found > 1_000_000 or not len(first):
            a, b = (np.concatenate([old, *new]) for old, new in zip((a, b), zip(*found, strict=True), strict=True))
            a, b = forest(a, b, len(bits))
            found, n_found = [], 0
    return order[a], order[b]


def _links(distance: int, radius: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        bits = rows["bits"].to_numpy(np.int64).view(np.uint64)
        part = PARTS[int(rows["leaf"].iloc[0]) % len(PARTS)]
        a, b = near_pairs(bits, bits & (part if radius == 0 else np.uint64(0)), distance)
        return pd.DataFrame({"a": bits[a].view(np.int64), "b": bits[b].view(np.int64)})

    return run


def near_duplicate_components(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    the component is the smallest id that links lead to, the own one included.
    Null ids never name a component: rows without any id in reach get null.
    """
    spark = docs.sparkSession
    prints = written(fingerprints(docs, shingle), "fingerprints")
    distinct = written(prints.groupBy("bits").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    n = distinct.count()
    depth = min(MAX_DEPTH, max(0, int(np.ceil(np.log2(max(n, 1) / LEAF)))))
    share = min(1.0, SAMPLE_PER_LEAF * 2**depth / max(n, 1))
    sample = distinct.filter(F.pmod(F.xxhash64("bits"), F.lit(1_000_000)) < int(share * 1_000_000)).select("bits")
    bits = np.sort(sample.toPandas()["bits"].to_numpy(np.int64)).view(np.uint64)
    bits = np.random.default_rng(0).permutation(bits)
    trees = [fit_tree(bits & part, depth) for part in PARTS]
    radius = part_radius(distance)
    links = (
        distinct.select("bits")
        .mapInArrow(_routed(spark.sparkContext.broadcast(trees), radius), "bits long, leaf long")
        .repartition(len(PARTS) * 2**depth // 16 + 1, "leaf")
        .groupBy("leaf")
        .applyInPandas(_links(distance, radius), "a long, b long")
    )
    parts = connected_components(links).withColumnRenamed("node", "bits")
    groups = distinct.join(parts, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    least = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    named = groups.select("bits", "component").join(least, "component").select("bits", "component_id")
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
