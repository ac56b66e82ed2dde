"""Language-model scores from a probabilistic suffix tree over words.

A state of the tree is a context of up to ``depth`` preceding words. A context
is kept if its next-word distribution diverges from that of its shorter suffix
by more than the cost of storing it. A word is scored in the longest kept suffix
of what precedes it; each state's distribution is smoothed with its parent's,
down to the word frequencies at the root.

Runs of words ("grams") that occur at least ``least`` times are counted and tested,
whatever the size of the corpus. Words, states and continuations are distributed
tables that grow with it. A text's score is a sum over its grams: a state scales
the probability of any next word, and a listed continuation adds to that. So
scoring looks up the grams of the texts in one table of weights. Most grams occur once. A first
pass counts parts of their hashes, so only those that may occur more often are exchanged whole.
Only speed depends on what is sent to every executor: the weights of the most frequent grams, at most
``1 / SENT_SHARE`` of each length, and bitmaps of bounded size that rule out most other grams.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covercast.llm.substring_dedup import pack, pack_sorted, unpack, unpack_sorted
from covercast.llm.tables import Scratch, written
from covercast.llm.words import LOWER, find_words, mix, text_slices
from covercast.session import ship_package

END = np.uint64(0x0E0D)  # stands after the last word of every text
BEGIN = np.uint64(0xB0B0)  # context before the first word
SENT_SHARE = 1e-7
GRAMS_PER_PART = 1_000_000
CELL_BITS = 40  # of a gram's hash tell it apart while grams seen too seldom are sorted out
MAX_BITS = 29  # log2 of the largest bitmap: 64 MB
HELD = 1_000_000  # grams counted in a task before it passes them on
_ODD = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class SuffixTree:
    """``weights`` has ``gram``, its count ``n`` and the log10 ``weight`` it adds to a text that holds it."""

    tokens: int
    distinct: int
    weights: DataFrame

    @property
    def norm(self) -> float:
        return self.tokens + 0.5 * (self.distinct + 1)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts with END after each text, and each text's first token."""
    words = find_words(texts, fold=LOWER)
    return np.insert(words.hashes(), words.first[1:], END), words.first + np.arange(len(words.first))


def _pair(prefix: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """The hash of a gram, from the grams without its last and without its first word."""
    return mix(prefix * _ODD ^ suffix)


def _grams(tokens: np.ndarray, first: np.ndarray, length: int):
    """For lengths from 2 on: each gram's last token, the gram, its prefix and its suffix.

    BEGIN precedes a text; no gram reaches further back.
    """
    place = np.arange(len(tokens)) - np.repeat(first[:-1], np.diff(first))
    gram = tokens
    for size in range(2, length + 1):
        prefix = np.concatenate([gram[:1], gram[:-1]])
        if size == 2:
            prefix[first[:-1]] = BEGIN
        suffix, gram = gram, _pair(prefix, gram)
        at = np.flatnonzero(place >= size - 2)
        yield at, gram[at], prefix[at], suffix[at]


def _counted(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Sum the last column over equal values of the first, and sort by it."""
    columns = [np.concatenate(x) for x in zip(*parts, strict=True)]
    order = np.argsort(columns[0])
    columns = [x[order] for x in columns]
    at = np.flatnonzero(np.append(True, columns[0][1:] != columns[0][:-1])[: len(order)])
    return (*[x[at] for x in columns[:-1]], np.add.reduceat(columns[-1], at) if len(at) else columns[-1])


def _count_words(batches):
    parts, pending = [], 0
    for batch in text_slices(batches):
        parts.append(np.unique(_tokens(batch.column("text"))[0], return_counts=True))
        pending += len(parts[-1][0])
        if pending > 4_000_000:
            parts, pending = [_counted(parts)], 0
    if parts:
        word, n = _counted(parts)
        for i in range(0, len(word), 100_000):
            arrays = [pa.array(word[i : i + 100_000].view(np.int64)), pa.array(n[i : i + 100_000])]
            yield pa.RecordBatch.from_arrays(arrays, ["word", "n"])


def _seen_cells(length: int, n_parts: int, known_sent):
    """The cells of all grams of one length and how often each occurs, packed for each range of hashes."""

    def packed(held):
        cells, n = _counted(held)
        cut = np.searchsorted(cells, _bounds(n_parts) >> np.uint64(64 - CELL_BITS))
        cut[-1] = len(cells)
        rows = [(i, pack_sorted(cells[a:b]), pack(n[a:b])) for i, (a, b) in enumerate(zip(cut, cut[1:], strict=False)) if a < b]
        kinds = (pa.int64(), pa.binary(), pa.binary())
        columns = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
        return pa.RecordBatch.from_arrays(columns, ["part", "cells", "n"])

    def run(batches):
        held, pending = [], 0
        for gram, *_ in _possible(batches, length, known_sent):
            held.append(np.unique(gram >> np.uint64(64 - CELL_BITS), return_counts=True))
            pending += len(held[-1][0])
            if pending > HELD:
                yield packed(held)
                held, pending = [], 0
        if pending:
            yield packed(held)

    return run


def _repeated_cells(least: int):
    """The cells of one range that occur often enough, as the hashes that begin with them."""

    def run(table: pa.Table) -> pa.Table:
        parts = [(unpack_sorted(a), unpack(b).astype(np.int64)) for a, b in zip(*(table[x].to_pylist() for x in ("cells", "n")), strict=True)]
        cells, n = _counted(parts)
        return pa.table({"gram": (cells[n >= least] << np.uint64(64 - CELL_BITS)).view(np.int64)})

    return run


def _bounds(n_parts: int) -> np.ndarray:
    """Where the range of 64-bit hashes is cut into parts."""
    return np.array([min(i * 2**64 // n_parts, 2**64 - 1) for i in range(n_parts + 1)], np.uint64)


def _possible(batches, length: int, *known_sent):
    """The grams of one length with their prefixes and suffixes, slice by slice of the texts.

    The first bitmap is of grams one word shorter: a gram is no more frequent than its prefix and suffix.
    The second one is of grams of this length.
    """
    for batch in text_slices(batches):
        *_, (_, gram, prefix, suffix) = _grams(*_tokens(batch.column("text")), length)
        ok = _marked(known_sent[0].value, prefix) & _marked(known_sent[0].value, suffix)
        if len(known_sent) > 1:
            ok &= _marked(known_sent[1].value, gram)
        yield gram[ok], prefix[ok], suffix[ok]


def _count_grams(length: int, n_parts: int, *known_sent):
    """Counts of the grams of one length, packed into one row for each range of hashes.

    Grams that the bitmaps rule out are left out.
    """

    def packed(held):
        gram, prefix, suffix, n = _counted(held)
        cut = np.searchsorted(gram, _bounds(n_parts))
        cut[-1] = len(gram)
        rows = []
        for part in np.flatnonzero(np.diff(cut)):
            of = slice(cut[part], cut[part + 1])
            order = np.argsort(prefix[of])  # equal prefixes side by side take little room
            rows.append((part, pack_sorted(prefix[of][order]), suffix[of][order].tobytes(), pack(n[of][order])))
        kinds = (pa.int64(), *[pa.binary()] * 3)
        columns = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
        return pa.RecordBatch.from_arrays(columns, ["part", "prefix", "suffix", "n"])

    def run(batches):
        held, pending = [], 0
        for columns in _possible(batches, length, *known_sent):
            held.append((*columns, np.ones(len(columns[0]), np.int64)))
            pending += len(columns[0])
            if pending > HELD:
                yield packed(held)
                held, pending = [], 0
        if pending:
            yield packed(held)

    return run


def _merge_grams(least: int):
    def run(table: pa.Table) -> pa.Table:
        prefix, suffix, n = (table[name].to_pylist() for name in ("prefix", "suffix", "n"))
        prefix = np.concatenate([unpack_sorted(x) for x in prefix])
        suffix = np.frombuffer(b"".join(suffix), np.uint64)
        n = np.concatenate([unpack(x) for x in n]).astype(np.int64)
        columns = _counted([(_pair(prefix, suffix), prefix, suffix, n)])
        kept = columns[-1] >= least
        return pa.table([pa.array(x[kept].view(np.int64)) for x in columns], ["gram", "prefix", "suffix", "n"])

    return run


def _bitmap(grams: DataFrame) -> np.ndarray:
    """A bit for each value of a hash's first bits, set for those of ``grams``.

    There are 8 to 16 bits for each gram, up to ``MAX_BITS`` in all; beyond, more grams are let through.
    """
    bits = min(MAX_BITS, max(12, (8 * grams.count()).bit_length()))
    rows = grams.groupBy(F.expr(f"shiftrightunsigned(gram, {64 - bits + 6})").alias("at")).agg(
        F.expr(f"bit_or(shiftleft(1L, int(shiftrightunsigned(gram, {64 - bits}) & 63)))").alias("bits")
    ).toArrow()
    out = np.zeros(1 << bits - 6, np.uint64)
    out[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return out


def _marked(bitmap: np.ndarray, gram: np.ndarray) -> np.ndarray:
    at = gram >> np.uint64(64 - 6 - (len(bitmap).bit_length() - 1))
    return (bitmap[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def _states(rows: DataFrame, grams: DataFrame, tokens: int) -> DataFrame:
    """The contexts whose continuations diverge enough from the parent's distribution.

    ``rows`` are continuations with their ``prefix``, count ``n`` and parent's
    probability ``p``. A context stays if its log-likelihood gain exceeds half a
    log of the corpus size an entry. ``rest`` is the weight of the parent's distribution.
    """
    sums = rows.groupBy("prefix").agg(
        F.sum("n").alias("listed"), F.count("*").alias("size"), F.sum("p").alias("mass"),
        F.sum(F.col("n") * F.log(F.col("n") / F.col("p"))).alias("gain"),
    )
    rest = F.col("total") - F.col("listed")
    unlisted = F.when(rest > 0, rest * F.log(rest / F.col("total") / F.greatest(1 - F.col("mass"), F.lit(1e-12))))
    gain = F.col("gain") - F.col("listed") * F.log("total") + F.coalesce(unlisted, F.lit(0.0))
    return (
        sums.join(grams.select(F.col("gram").alias("prefix"), F.col("n").alias("total")), "prefix")
        .filter(gain > 0.5 * F.col("size") * float(np.log(max(tokens, 2))))
        .select("prefix", "total", (rest + 1.0).alias("rest"))
    )


def fit_suffix_tree(texts: DataFrame, depth: int = 2, least: int = 2) -> tuple[SuffixTree, DataFrame]:
    """Learn from the column ``text``; returns the tree and the vocabulary (``word`` hash, ``n``).

    Contexts and continuations need ``least`` occurrences to enter the tree. Null
    texts count as empty: they hold the end token only. Without texts the tree is
    empty and every token equally unknown.
    """
    spark = texts.sparkSession
    ship_package(spark)
    texts = texts.select("text")
    vocabulary = written(
        texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")),
        "vocabulary",
    )
    tokens, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    weights = spark.createDataFrame([], "gram long, n long, weight double")
    tree = SuffixTree(tokens, distinct, weights)
    begin = vocabulary.filter(F.col("word") == int(END)).select(F.lit(int(BEGIN)).cast("long").alias("word"), "n")
    grams = vocabulary.union(begin).filter(F.col("n") >= least).select(
        F.col("word").alias("gram"), "n", ((F.col("n") + 0.5) / tree.norm).alias("p")
    )
    send = spark.sparkContext.broadcast
    n_parts, shorter = tokens // GRAMS_PER_PART + 1, send(_bitmap(grams))
    before = Scratch(spark)
    for length in range(2, depth + 2 if tokens else 2):
        now, counting = Scratch(spark), Scratch(spark)
        seen = texts.mapInArrow(_seen_cells(length, n_parts // 4 + 1, shorter), "part long, cells binary, n binary")
        repeated = counting.written(seen.groupBy("part").applyInArrow(_repeated_cells(least), "gram long"), "repeated")
        same = send(_bitmap(repeated))
        counting.delete()
        found = texts.mapInArrow(
            _count_grams(length, n_parts, shorter, same), "part long, prefix binary, suffix binary, n binary"
        )
        # Stored before the join, so that what the texts sent and what the join exchanges are never on disk together.
        counted = counting.written(
            found.groupBy("part").applyInArrow(_merge_grams(least), "gram long, prefix long, suffix long, n long"), "counted"
        )
        parents = grams.select(F.col("gram").alias("suffix"), "p")
        rows = now.written(counted.join(parents, "suffix").drop("suffix"), "grams")
        counting.delete()
        states = now.written(_states(rows, grams, tokens), "states")
        parent = F.col("rest") * F.col("p")
        kept = Scratch(spark)
        grams = kept.written(
            rows.join(states, "prefix", "left" if length <= depth else "inner").select(
                "gram", "n",
                F.coalesce((F.col("n") + parent) / (F.col("total") + 1), "p").alias("p"),
                F.log10(1 + F.col("n") / parent).alias("weight"),
            ),
            "continuations",
        )
        contexts = states.select("prefix", "total", F.log10(F.col("rest") / (F.col("total") + 1)))
        weights = weights.union(written(contexts.union(grams.filter("weight IS NOT NULL").select("gram", "n", "weight")), "weights"))
        now.delete()
        before.delete()
        before = kept
        if length <= depth:
            shorter = send(_bitmap(grams))
    before.delete()
    tree.weights = weights
    return tree, vocabulary


def _cuts(grams: np.ndarray, n_parts: int) -> np.ndarray:
    """Where sorted ``grams`` are cut into the parts that meet in one task."""
    part = (grams >> np.uint64(40)) * np.uint64(n_parts) >> np.uint64(24)
    return np.searchsorted(part, np.arange(n_parts + 1, dtype=np.uint64))


def _packed_weights(n_parts: int):
    """Weights of grams, packed into one row for each part. A word has its count and needs no weight."""

    def packed(held):
        gram, n, weight = (np.concatenate(x) for x in zip(*held, strict=True))
        order = np.argsort(gram)
        gram, n, weight = gram[order], n[order], weight[order].astype(np.float32)
        cut = _cuts(gram, n_parts)
        of = [(i, slice(a, b)) for i, (a, b) in enumerate(zip(cut, cut[1:], strict=False)) if a < b]
        columns = [
            pa.array([i for i, _ in of]),
            pa.array([pack_sorted(gram[x]) for _, x in of], pa.binary()),
            pa.array([pack(n[x]) for _, x in of], pa.binary()),
            pa.array([weight[x].tobytes() for _, x in of], pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(columns, ["part", "grams", "n", "weights"])

    def run(batches):
        held, pending = [], 0
        for batch in batches:
            gram, n, weight = (batch.column(x).to_numpy(False) for x in ("gram", "n", "weight"))
            held.append((gram.view(np.uint64), n, weight))
            pending += len(gram)
            if pending > HELD:
                yield packed(held)
                held, pending = [], 0
        if pending:
            yield packed(held)

    return run


SUMS = ("doc_id", "n_tokens", "n_known", "base_score", "score")
ASKED = "part long, block long, own binary, grams binary, texts binary"
ADDED = "block long, own binary, texts binary, known binary, base binary, score binary"


def _score(frequent_sent, weighted_sent, depth: int, unknown: float, n_parts: int):
    """Blocks of texts: a row with the texts' sums over frequent grams, and rows with packed other grams that may have a weight.

    A block is named by its first text's ``row``."""

    def packed(own, held):
        own = pa.Table.from_batches(own)
        gram, row = (np.concatenate(x) for x in zip(*held, strict=True))
        order = np.argsort(gram)
        gram, row, first = gram[order], row[order], own["row"][0].as_py()
        cut = _cuts(gram, n_parts)
        of = [(i, slice(a, b)) for i, (a, b) in enumerate(zip(cut, cut[1:], strict=False)) if a < b]
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, own.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_table(own)
        rows = [(first % n_parts, first, sink.getvalue().to_pybytes(), None, None)]
        rows += [(i, first, None, pack_sorted(gram[x]), pack(row[x] - first)) for i, x in of]
        kinds = (pa.int64(), pa.int64(), *[pa.binary()] * 3)
        columns = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
        return pa.RecordBatch.from_arrays(columns, ["part", "block", "own", "grams", "texts"])

    def run(batches):
        gram, count, weight = frequent_sent.value
        own, held, pending = [], [], 0
        for batch in text_slices(batches):
            tokens, first = _tokens(batch.column("text"))
            n, row = len(first) - 1, batch.column("row").to_numpy()
            text = np.repeat(np.arange(n), np.diff(first))
            sums = [np.zeros(n), np.diff(first) * unknown, np.diff(first) * unknown]
            begin = (np.arange(n), np.full(n, BEGIN))
            for of, x in (begin, (text, tokens), *((text[at], x) for at, x, *_ in _grams(tokens, first, depth + 1))):
                weighted = _marked(weighted_sent.value, x)
                of, x = of[weighted], x[weighted]
                at = np.minimum(np.searchsorted(gram, x), max(len(gram) - 1, 0))
                found = gram[at] == x if len(gram) else np.zeros(len(x), bool)
                seen = count[at[found]]
                for total, column in zip(sums, (seen > 0, np.log10(2.0 * seen + 1), weight[at[found]]), strict=True):
                    total += np.bincount(of[found], column, n)
                held.append((x[~found], row[of[~found]]))
                pending += len(held[-1][0])
            columns = [row, batch.column("doc_id"), np.diff(first), sums[0].astype(np.int64), *sums[1:]]
            columns = [x if isinstance(x, pa.Array) else pa.array(x) for x in columns]
            own.append(pa.RecordBatch.from_arrays(columns, ["row", *SUMS]))
            pending += n
            if pending > HELD:
                yield packed(own, held)
                own, held, pending = [], [], 0
        if own:
            yield packed(own, held)

    return run


def _add_rare(asked: pa.Table, weights: pa.Table) -> pa.Table:
    """What one part's grams add to the texts of each block, packed, and the blocks' own sums as they are."""
    names = [x.split()[0] for x in ADDED.split(", ")]
    is_own = pc.is_valid(asked["own"])
    own, packed = asked.filter(is_own), asked.filter(pc.invert(is_own)).sort_by("block")
    rows = [(*x, None, None, None, None) for x in zip(own["block"].to_pylist(), own["own"].to_pylist(), strict=True)]
    if packed.num_rows and weights.num_rows:
        gram = np.concatenate([unpack_sorted(x) for x in weights["grams"].to_pylist()])
        n = np.concatenate([unpack(x) for x in weights["n"].to_pylist()]).astype(np.int64)
        weight = np.frombuffer(b"".join(weights["weights"].to_pylist()), np.float32) + np.log10(2.0 * n + 1)
        gram, at = np.unique(gram, return_inverse=True)
        n, weight = np.bincount(at, n, len(gram)), np.bincount(at, weight, len(gram))
        sought = np.concatenate([unpack_sorted(x) for x in packed["grams"].to_pylist()])
        blocks = packed["block"].to_numpy()
        row = [first + unpack(x).astype(np.int64) for first, x in zip(blocks, packed["texts"].to_pylist(), strict=True)]
        at = np.minimum(np.searchsorted(gram, sought), len(gram) - 1)
        found = gram[at] == sought
        at, (row, of) = at[found], np.unique(np.concatenate(row)[found], return_inverse=True)
        sums = [np.bincount(of, x[at], len(row)) for x in (n > 0, np.log10(2 * n + 1), weight)]
        cut = np.append(np.searchsorted(row, blocks), len(row))  # a block's texts come before the next block
        for block, a, b in zip(blocks.tolist(), cut, cut[1:], strict=False):
            if a < b:
                rows.append((block, None, pack_sorted(row[a:b] - block), *[pack(x[a:b].view(np.uint64)) for x in sums]))
    kinds = (pa.int64(), *[pa.binary()] * 5)
    columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
    return pa.table([pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)], names)


def _totals(added: pa.Table) -> pa.Table:
    """The texts of one block with their own sums and all that was added."""
    own = pa.ipc.open_stream(added.filter(pc.is_valid(added["own"]))["own"][0].as_py()).read_all()
    row = own["row"].to_numpy()
    sums = [own[x].to_numpy().astype(float) for x in SUMS[2:]]
    for block, _, texts, *more in zip(*(x.to_pylist() for x in added.columns), strict=True):
        if texts is not None:
            at = np.searchsorted(row, block + unpack_sorted(texts).astype(np.int64))
            for total, x in zip(sums, more, strict=True):
                total[at] += unpack(x).view(float)
    return pa.table([own["doc_id"], own["n_tokens"], sums[0].astype(np.int64), *sums[1:]], list(SUMS))


def suffix_tree_scores(docs: DataFrame, tree: SuffixTree, vocabulary: DataFrame, depth: int = 2) -> DataFrame:
    """Score every text with a tree fitted with the same ``depth``.

    ``docs`` has ``doc_id`` and ``text``; each row is scored on its own, also if
    its id repeats or is null. Returns ``doc_id``, ``n_tokens`` (words and the end),
    ``n_known`` (tokens that the vocabulary has), ``base_score`` (log10
    probability under smoothed word frequencies alone) and ``score`` (under the tree).
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = docs.schema["doc_id"].dataType.simpleString()
    above_unknown = F.log10(2 * F.col("n") + 1)
    words = vocabulary.select(F.col("word").alias("gram"), "n", above_unknown.alias("base"), above_unknown.alias("weight"))
    weights = words.union(tree.weights.select("gram", "n", F.lit(None).cast("double"), "weight"))
    is_frequent = F.col("n") >= SENT_SHARE * tree.tokens  # a gram has the same count in each of its rows
    count = F.when(F.col("base").isNotNull(), F.least("n", F.lit(2**31 - 1))).otherwise(0).cast("int")
    frequent = weights.filter(is_frequent).select("gram", count.alias("count"), "weight").toArrow()
    gram, row = np.unique(frequent["gram"].to_numpy().view(np.uint64), return_inverse=True)
    counts = np.bincount(row, frequent["count"].to_numpy(), len(gram)).astype(np.int32)
    columns = (gram, counts, np.bincount(row, frequent["weight"].to_numpy(), len(gram)))
    del frequent, row
    send = spark.sparkContext.broadcast
    n_parts = tree.tokens // (2 * GRAMS_PER_PART) + 1
    rare = weights.filter(~is_frequent).select("gram", count.cast("long").alias("n"), F.when(F.col("base").isNull(), F.col("weight")).otherwise(0.0).alias("weight"))
    rare = rare.mapInArrow(_packed_weights(n_parts), "part long, grams binary, n binary, weights binary")
    scored = docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        _score(send(columns), send(_bitmap(weights)), depth, float(np.log10(0.5 / tree.norm)), n_parts), ASKED
    )
    # The grams of texts and their weights meet packed, a tenth of the size of single rows. So do the sums of a block's texts.
    added = scored.groupBy("part").cogroup(rare.groupBy("part")).applyInArrow(_add_rare, ADDED)
    sums = f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double"
    return written(added.groupBy("block").applyInArrow(_totals, sums), "tree-scores")
