"""Documents whose sets of word n-grams overlap: a Jaccard join by grouped prefixes.

Two sets that are similar enough must share one of their first few n-grams in any
common order. The order here puts rare n-grams first. An n-gram found in one document
can match nothing, so it takes a place in a set's prefix but is not listed, and
most documents have no prefix left.

Equal sets are joined once. Sets of one size with the same prefix have the same candidates
and form a group; groups, not sets, are looked up by n-gram, and pairs of groups are
filtered by size and by how much can still match after the shared n-gram. Then their
members are compared exactly.

What is asked for are the classes of linked documents, so pairs within a class need no check.
Each group's members are first compared with one of them, and that one with its neighbours
under each n-gram; then members with neighbours of other classes, in a few different orders. That joins nearly all members of large classes with a number of
comparisons in proportion to their size. Then every candidate pair is compared that still lies across two classes.

How often n-grams occur is counted over all documents, by a part of their hashes. Documents lie in
blocks of some megabytes; blocks send their n-grams' hashes packed and get back one small number for each.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covercast.llm.components import connected_components
from covercast.llm.substring_dedup import pack, pack_sorted, unpack, unpack_sorted
from covercast.llm.tables import written
from covercast.llm.words import LOWER, find_words, mix, text_slices
from covercast.session import ship_package

BLOCK_BYTES = 8 << 20
CELL_BITS = 40  # of an n-gram's hash tell it apart when counting
PART_CELLS = 1 << 22  # cells counted in one group
TURNS = 3  # of comparing neighbours, before all pairs that are left
WIDTH = 16  # neighbours on each side from the second turn on
_FACTOR = np.uint64(0xA0761D6478BD642F)


def ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram hashes of each text, sorted, one text after another, and where each text's begin.

    A text of fewer words is one n-gram; a text without words has none.
    """
    words = find_words(texts, fold=LOWER)
    hashes, counts = words.hashes(), words.counts
    first, grams = words.windows(hashes, n)
    at = np.searchsorted(first, words.first)
    sets = [np.unique(grams[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
    for size in range(1, n):
        short = np.flatnonzero(counts == size)
        gram = np.full(len(short), size, np.uint64)
        for place in range(size):
            gram = mix(gram ^ hashes[words.first[short] + place]) * _FACTOR
        for text, one in zip(short, gram.reshape(-1, 1), strict=True):
            sets[text] = one
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.insert(np.cumsum([len(x) for x in sets]), 0, 0)


def _set_ids(grams: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A 64-bit number for each set, equal for equal sets."""
    sums = np.insert(np.cumsum(mix(grams ^ _FACTOR)), 0, 0)[at]
    return mix(np.diff(sums) + np.diff(at).astype(np.uint64)).view(np.int64)


def _blocks(n: int):
    def run(batches):
        for batch in text_slices(batches, BLOCK_BYTES):
            texts = batch.column("text")
            parts = [ngram_sets(x.column("text"), n) for x in text_slices([batch])]
            sizes = np.concatenate([np.diff(at) for _, at in parts])
            ids = np.concatenate([_set_ids(*x) for x in parts])
            sink = pa.BufferOutputStream()
            slim = pa.record_batch([texts], ["text"])
            with pa.ipc.new_stream(sink, slim.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(slim)
            docs = pa.StructArray.from_arrays([batch.column("doc_id"), pa.array(sizes), pa.array(ids)], ["doc_id", "size", "node"])
            yield pa.RecordBatch.from_arrays(
                [pa.array([sink.getvalue().to_pybytes()], pa.binary()), pa.array([sizes.sum()]), pa.ListArray.from_arrays([0, len(docs)], docs)],
                ["pack", "n_grams", "docs"],
            )

    return run


def _open(packed: bytes, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A block's n-gram sets, their starts, the cells that the block has, each n-gram's cell, and cell counts."""
    texts = pa.ipc.open_stream(packed).read_next_batch()
    parts = [ngram_sets(x.column("text"), n) for x in text_slices([texts])]
    sizes = np.concatenate([np.diff(at) for _, at in parts])
    grams = np.concatenate([x for x, _ in parts])
    cells, which, counts = np.unique(grams >> np.uint64(64 - CELL_BITS), return_inverse=True, return_counts=True)
    return grams, np.insert(np.cumsum(sizes), 0, 0), cells, which, counts


def _cuts(cells: np.ndarray, n_parts: int) -> np.ndarray:
    """Where sorted cells are cut into ranges of equal width."""
    bounds = np.arange(n_parts + 1, dtype=object) * (1 << CELL_BITS) // n_parts
    return np.searchsorted(cells, bounds.astype(np.uint64))


def _count(n: int, n_parts: int):
    def run(batches):
        for batch in batches:
            for block, data in zip(batch.column("block").to_pylist(), batch.column("pack"), strict=True):
                _, _, cells, _, counts = _open(data.as_buffer(), n)
                cut = _cuts(cells, n_parts)
                parts = np.flatnonzero(np.diff(cut))
                packed = [(pack_sorted(cells[cut[i] : cut[i + 1]]), pack(counts[cut[i] : cut[i + 1]])) for i in parts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(parts), pa.array([block] * len(parts), pa.int64()), *(pa.array([x[i] for x in packed], pa.binary()) for i in (0, 1))],
                    ["part", "block", "cells", "counts"],
                )

    return run


def _levels(rows: pd.DataFrame) -> pd.DataFrame:
    """For each block's cells: 0 if one document has them, else 1 and one more for each factor of 16."""
    blocks = [unpack_sorted(x) for x in rows["cells"]]
    _, which = np.unique(np.concatenate(blocks), return_inverse=True)
    total = np.bincount(which, np.concatenate([unpack(x) for x in rows["counts"]]))
    level = np.where(total > 1, 1 + np.floor(np.log2(total) / 4), 0).astype(np.uint8)[which]
    parts = np.split(level, np.cumsum([len(x) for x in blocks])[:-1])
    return pd.DataFrame({"block": rows["block"], "part": rows["part"], "levels": [pack(x) for x in parts]})


def _sets(n: int, percent: int):
    """Sets that can have a partner, without n-grams of one document, rare n-grams first."""

    def run(batches):
        for batch in batches:
            for r in batch.to_pylist():
                grams, at, _, which, _ = _open(r["pack"], n)
                levels = np.concatenate([unpack(x["levels"]) for x in sorted(r["answers"], key=lambda x: x["part"])])[which]
                node = _set_ids(grams, at)
                ids, first = np.unique(node, return_index=True)
                out = []
                for text in first[np.isin(ids, r["own"])]:
                    part = slice(at[text], at[text + 1])
                    level, size = levels[part], int(at[text + 1] - at[text])
                    shared = np.flatnonzero(level)
                    prefix = len(shared) - -(-percent * size // 100) + 1
                    if prefix > 0:
                        shared = shared[np.argsort(level[shared], kind="stable")]
                        out.append((node[text], size, prefix, grams[part][shared].view(np.int64)))
                for i in range(0, len(out), 500):
                    columns = zip(*out[i : i + 500], strict=True)
                    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["node", "size", "prefix", "grams"]
                    )

    return run


def _neighbours(width: int):
    """Each row with the ``width`` rows before it that have the same n-gram and another class."""

    def run(batches):
        held = None
        for batch in batches:
            old = held.num_rows if held else 0
            rows = pa.Table.from_batches([held, batch] if held else [batch])
            gram, label = rows["gram"].to_numpy(), rows["class"].to_numpy()
            names = [f"{side}_{name}" for side in "ab" for name in rows.column_names]
            for back in range(1, min(width, len(gram) - 1) + 1):
                a = np.flatnonzero((gram[back:] == gram[:-back]) & (label[back:] != label[:-back]))
                a = a[a + back >= old]
                yield from pa.table([*rows.take(a).columns, *rows.take(a + back).columns], names).to_batches()
            held = rows.slice(max(0, len(gram) - width)).combine_chunks().to_batches()[0] if len(gram) else None

    return run


def _similar(overlap: Column, a: Column, b: Column, percent: int) -> Column:
    return (100 + percent) * overlap >= percent * (a + b)


def _can_match(percent: int) -> Column:
    """Whether enough n-grams are left from the shared one on, in both of ``a_`` and ``b_``."""
    return _similar(F.least("a_left", "b_left"), F.col("a_size"), F.col("b_size"), percent)


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of sets that are similar."""
    side = lambda x: sets.select(F.col("node").alias(x), F.col("size").alias(f"{x}_size"), F.col("grams").alias(f"{x}_grams"))
    overlap = F.size(F.array_intersect("a_grams", "b_grams"))
    both = pairs.distinct().join(side("a"), "a").join(side("b"), "b")
    return both.filter(_similar(overlap, F.col("a_size"), F.col("b_size"), percent)).select("a", "b")


def _near(index: DataFrame, turn: int, percent: int) -> DataFrame:
    """Pairs of sets that stand side by side under an n-gram, in another order each turn."""
    parts = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["gram", *(["size"] if turn == 0 else []), F.xxhash64("gram", "node", F.lit(turn))]
    ordered = index.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    sides = ", ".join(f"`{x}_{name}` {kind}" for x in "ab" for name, kind in index.dtypes)
    near = ordered.mapInArrow(_neighbours(WIDTH if turn else 1), sides).filter(_can_match(percent))
    return near.select(F.least("a_node", "b_node").alias("a"), F.greatest("a_node", "b_node").alias("b"))


def _still_open(members: DataFrame, index: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each set with its class so far, and the n-grams' groups where an n-gram has more than one class."""
    classes = connected_components(links)
    members = members.drop("class").join(classes.toDF("node", "class"), "node", "left")
    members = written(members.withColumn("class", F.coalesce("class", "node")), "members")
    spans = members.groupBy("group").agg(
        F.min_by("class", "node").alias("class"), F.min("class").alias("low"), F.max("class").alias("high")
    )
    index = index.drop("class", "low", "high").join(spans, "group")
    mixed = index.groupBy("gram").agg(F.min("low").alias("least"), F.max("high").alias("most")).filter("least < most")
    return members, written(index.join(mixed.select("gram"), "gram", "left_semi"), "open-index")


def _across(members: DataFrame, index: DataFrame, percent: int) -> DataFrame:
    """All candidate pairs of sets in different classes: pairs of groups first, then their members."""
    side = lambda x, of, key: of.select(*(F.col(c).alias(c if c == key else f"{x}_{c}") for c in of.columns))
    pairs = side("a", index, "gram").join(side("b", index, "gram"), "gram").filter(
        "a_group <= b_group AND least(a_low, b_low) < greatest(a_high, b_high)"
    )
    pairs = pairs.filter(_can_match(percent)).select("a_group", "b_group").distinct()
    both = pairs.join(side("a", members, ""), "a_group").join(side("b", members, ""), "b_group")
    return both.filter("a_class <> b_class").select(F.least("a_node", "b_node").alias("a"), F.greatest("a_node", "b_node").alias("b"))


def _classes(sets: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` of every set that is linked to another one."""
    prefix = F.slice("grams", 1, F.col("prefix"))
    members = sets.select("node", F.xxhash64("size", prefix).alias("group"))
    members = written(members.join(members.groupBy("group").agg(F.min("node").alias("leader")), "group"), "members")
    index = written(
        sets.join(members.filter("node = leader").select("node", "group"), "node")
        .select("group", "node", "size", F.size("grams").alias("n"), F.posexplode(prefix).alias("place", "gram"))
        .select("gram", "size", "node", "group", F.col("node").alias("class"), (F.col("n") - F.col("place")).alias("left")),
        "index",
    )
    pairs = _near(index, 0, percent).union(members.filter("node <> leader").select("leader", "node"))
    links = written(_linked(pairs, sets, percent), "links")
    for turn in range(1, TURNS):
        members, index = _still_open(members, index, links)
        each = index.drop("node", "class").join(members.select("group", "node", "class"), "group")
        links = links.union(written(_linked(_near(each, turn, percent), sets, percent), "links"))
    members, index = _still_open(members, index, links)
    across = written(_across(members, index, percent), "across")
    return connected_components(links.union(written(_linked(across, sets, percent), "links")))


def ngram_jaccard_classes(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` (the size of its set) and ``component_id`` of every row.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read. A text's set holds its distinct
    runs of ``n`` words, in lower case for ASCII letters; a shorter text is one run. Rows are linked if
    their sets share at least ``percent`` of their union. ``component_id`` is the smallest id that links lead
    to, the own one included. Null texts and texts without words are linked with nothing.
    Rows with equal ids are compared like others. Null ids never name a component: rows without any id in
    reach get null. Sets and n-grams are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = docs.schema["doc_id"].dataType.simpleString()
    blocks = docs.select("doc_id", "text").mapInArrow(
        _blocks(n), f"pack binary, n_grams long, docs array<struct<doc_id {kind}, size long, node long>>"
    )
    blocks = written(blocks.withColumn("block", F.monotonically_increasing_id()), "blocks")
    total = blocks.agg(F.sum("n_grams")).first()[0] or 0
    rows = blocks.select("block", F.inline("docs"))
    nodes = rows.filter("size > 0").groupBy("node").agg(F.min("block").alias("block"), F.min("doc_id").alias("least"))
    nodes = written(nodes, "nodes")

    counted = blocks.select("block", "pack").mapInArrow(
        _count(n, total // PART_CELLS + 1), "part long, block long, cells binary, counts binary"
    )
    answers = counted.groupBy("part").applyInPandas(_levels, "block long, part long, levels binary")
    answers = answers.groupBy("block").agg(F.collect_list(F.struct("part", "levels")).alias("answers"))
    own = nodes.groupBy("block").agg(F.collect_list("node").alias("own"))
    asked = blocks.select("block", "pack").join(answers.join(own, "block").hint("shuffle_hash"), "block")
    sets = written(asked.mapInArrow(_sets(n, percent), "node long, size long, prefix int, grams array<long>"), "sets")

    named = nodes.join(_classes(sets, percent), "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.select("node", "component").join(least, "component").select("node", "component_id")
    empty = rows.filter("size = 0").select("doc_id", "size", F.col("doc_id").alias("component_id"))
    return rows.filter("size > 0").join(named, "node").select("doc_id", "size", "component_id").union(empty).withColumnRenamed(
        "size", "n_shingles"
    )
