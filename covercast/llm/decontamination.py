"""Finds test items inside documents by size-partitioned MinHash containment search.

Against a whole long document a short item's resemblance is close to zero, so
MinHash would miss it. Items are therefore partitioned by size (up to 16, 32, 64
... shingles), and each partition searches stretches of text not much longer than
its items. Wherever an item stands, one stretch holds all of it. An item and a
stretch that agree in any of 64 minimum hashes are candidates. The two resemble
each other by a quarter or more if the item is there whole, so it is missed with
a chance below one in a million. Candidates are verified by exact
containment: the share of the item's distinct shingles that the document has.

Items with few distinct shingles, for their length or at all, resemble a stretch
too little for that. A document that holds such an item lacks so few of its
shingles that it must have one of a chosen few, and these are looked up directly:
none is missed. Items of fewer words than a shingle are looked up as whole runs.

Items are a fixed query set. They are sent to all tasks in groups of bounded
size, and each group is one pass over the documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covercast.llm.words import LOWER, NOT_ALNUM, find_words, text_slices
from covercast.session import ship_package

SHINGLE = 5
CONTAINMENT = 0.8
HASHES = 64
BLOCK = 16  # shingles; stretches begin at multiples of it
FEW = 16  # distinct shingles, up to which an item is looked up by some of them
ITEMS_PER_PASS = 20_000
_FACTORS = np.random.default_rng(7).integers(1, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingles(texts: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each text's begin.

    A text of fewer words is one shingle of all its words; without words it has none.
    """
    words = find_words(texts, NOT_ALNUM, LOWER)
    hashes, counts = words.hashes(), words.counts
    first, runs = words.windows(hashes, size)
    text = np.searchsorted(words.first, first, "right") - 1
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        if len(short):
            value = np.full(len(short), n, np.uint64)
            for j in range(n):
                value = value * np.uint64(0x9E3779B97F4A7C15) + hashes[words.first[short] + j]
            text, runs = np.concatenate([text, short]), np.concatenate([runs, value])
    order = np.argsort(text, kind="stable")
    return runs[order], np.searchsorted(text[order], np.arange(len(texts) + 1))


class Lookup:
    """Items by hashes; an item can have several, and a hash several items."""

    def __init__(self, pairs: list[tuple[int, int]]):
        pairs = sorted(pairs)
        self.hashes = np.array([x for x, _ in pairs], np.uint64)
        self.items = np.array([x for _, x in pairs], np.int64)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``hashes`` and the items found there."""
        a, b = (np.searchsorted(self.hashes, hashes, side) for side in ("left", "right"))
        at = np.flatnonzero(b > a)
        times = (b - a)[at]
        which = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(a[at], times)
        return np.repeat(at, times), self.items[which]


class Items:
    """A group of test items, partitioned by size, with their minimum hashes."""

    def __init__(self, ids: list, texts: list[str]):
        words = find_words(pa.array(texts, pa.string()), NOT_ALNUM, LOWER).counts
        hashes, first = shingles(pa.array(texts, pa.string()))
        sets = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
        kept = [i for i, x in enumerate(sets) if len(x)]
        self.ids, self.sets = [ids[i] for i in kept], [sets[i] for i in kept]
        places, words = np.diff(first)[kept], words[kept]
        self.runs = {}
        for n in np.unique(words[words < SHINGLE]).tolist():
            own = np.flatnonzero(words == n)
            runs, _ = shingles(pa.array([texts[kept[i]] for i in own], pa.string()), n)
            self.runs[n] = Lookup(list(zip(runs.tolist(), own.tolist(), strict=True)))
        distinct = np.array([len(x) for x in self.sets], np.int64)
        few = (words >= SHINGLE) & ((distinct <= FEW) | (2 * distinct < places))
        spare = distinct - np.ceil(CONTAINMENT * distinct - 1e-9).astype(int)  # shingles that a document may lack
        self.few = Lookup([(x, i) for i in np.flatnonzero(few).tolist() for x in self.sets[i][: spare[i] + 1].tolist()])
        size = np.maximum(np.ceil(np.log2(np.maximum(places, 1) / BLOCK)), 0).astype(int)
        self.parts = {}
        large = (words >= SHINGLE) & ~few
        for part in np.unique(size[large]):
            own = np.flatnonzero(large & (size == part))
            least = np.array([[(self.sets[i].astype(np.uint32) * f).min() for i in own] for f in _FACTORS])
            order = np.argsort(least, axis=1)
            low = np.zeros((HASHES, 65536), bool)
            np.put_along_axis(low, (least & np.uint32(0xFFFF)).astype(np.int64), True, axis=1)
            self.parts[int(part)] = (np.take_along_axis(least, order, 1), own[order], low)

    def candidates(self, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """(text, item) pairs that share a minimum hash in some stretch, or a looked-up shingle."""
        n = np.diff(first)
        blocks = -(-n // BLOCK)
        begin = np.cumsum(blocks) - blocks
        text = np.repeat(np.arange(len(n)), blocks)
        place = (np.arange(blocks.sum()) - begin[text]) * BLOCK + np.arange(BLOCK)[:, None]
        grid = hashes[np.minimum(place, n[text] - 1) + first[text]].astype(np.uint32)
        at, items = self.few.find(hashes)
        found = [(np.searchsorted(first, at, "right") - 1) * len(self.ids) + items]
        for j, factor in enumerate(_FACTORS if self.parts else []):
            one = (grid * factor).min(axis=0)
            many, width = one, 1  # minima over ``width`` blocks from each block on
            for part in range(max(self.parts, default=-1) + 1):
                both = np.minimum(many[: len(many) - width], many[width:]) if part else many
                if part:
                    many, width = np.append(both, many[len(many) - width :]), 2 * width
                if part not in self.parts:
                    continue
                stretch = many.copy()
                reach = len(one) - width
                if reach > 0:
                    stretch[:reach] = np.minimum(stretch[:reach], one[width:])
                least, items, low = (x[j] for x in self.parts[part])
                at = np.flatnonzero(low[stretch & np.uint32(0xFFFF)])
                a, b = (np.searchsorted(least, stretch[at], side) for side in ("left", "right"))
                times = b - a
                which = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(a, times)
                found.append(np.unique(np.repeat(text[at], times) * len(self.ids) + items[which]))
        return np.unique(np.concatenate(found))

    def search(self, texts: pa.Array) -> list[tuple[int, object, float]]:
        """(text, item id, containment) for every contained item."""
        hashes, first = shingles(texts)
        out, own, at = [], None, -1
        for n, lookup in self.runs.items():
            runs, begin = shingles(texts, n)
            place, items = lookup.find(runs)
            pairs = np.unique((np.searchsorted(begin, place, "right") - 1) * len(self.ids) + items)
            out += [(x // len(self.ids), self.ids[x % len(self.ids)], 1.0) for x in pairs.tolist()]
        for pair in self.candidates(hashes, first).tolist() if self.ids else []:
            text, item = divmod(pair, len(self.ids))
            if text != at:
                own, at = np.sort(hashes[first[text] : first[text + 1]]), text
            wanted = self.sets[item]
            share = (own[np.minimum(np.searchsorted(own, wanted), len(own) - 1)] == wanted).mean()
            if share >= CONTAINMENT:
                out.append((text, self.ids[item], float(share)))
        return out


def _groups(items: DataFrame):
    """The items in groups of bounded size, each sent to all executors."""
    spark = items.sparkSession
    items = items.select("item_id", "text").filter("text IS NOT NULL")
    passes = items.count() // ITEMS_PER_PASS + 1
    for i in range(passes):
        group = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).toPandas()
        yield spark.sparkContext.broadcast(Items(group["item_id"].tolist(), group["text"].tolist()))


def contained_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``containment`` for each document that holds a test item.

    An item counts as held if the document has at least 80 % of its distinct
    five-word shingles. Words are runs of letters and digits, A-Z in lower
    case. An item of fewer than five words is held wherever its words stand in
    a row, so one common word is held by most documents. Null and
    wordless texts hold nothing and are never held. Rows with equal ids are
    searched separately.
    """
    ship_package(docs.sparkSession)
    id_type, item_type = docs.schema["doc_id"].dataType, items.schema["item_id"].dataType

    def search(group):
        def run(batches):
            for batch in text_slices(batches):
                rows = group.value.search(batch.column("text"))
                which = pa.array([x[0] for x in rows], pa.int64())
                yield pd.DataFrame(
                    {
                        "doc_id": batch.column("doc_id").take(which).to_pandas(),
                        "item_id": [x[1] for x in rows],
                        "containment": [x[2] for x in rows],
                    }
                )

        return lambda batches: (pa.RecordBatch.from_pandas(x, preserve_index=False) for x in run(batches) if len(x))

    schema = f"doc_id {id_type.simpleString()}, item_id {item_type.simpleString()}, containment double"
    found = None
    for group in _groups(items):
        one = docs.select("doc_id", "text").mapInArrow(search(group), schema)
        found = one if found is None else found.union(one)
    return found


def without_contained_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that hold none of the items (see ``contained_items``)."""
    ship_package(docs.sparkSession)

    def keep(group):
        def run(batches):
            for batch in text_slices(batches):
                clean = np.ones(batch.num_rows, bool)
                clean[[x[0] for x in group.value.search(batch.column("text"))]] = False
                yield batch.filter(pa.array(clean))

        return run

    for group in _groups(items):
        docs = docs.mapInArrow(keep(group), docs.schema)
    return docs
