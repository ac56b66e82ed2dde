"""Hard negatives for contrastive training, from exact integer scores by table lookups.

An anchor's positives are the best-scoring rows of its own label. Its hard negatives
are rows of other labels that score a good part of what a positive does, but not so much
that they are likely to be positives with a wrong label.

Scores are inner products of vectors rounded to whole numbers, found by the method
of the Four Russians. A candidate's numbers are cut into bit planes, and each plane into
bytes, one for eight dimensions. For each eight dimensions of an anchor a table holds the
sum of every subset. One lookup then adds up to eight products, and the planes'
sums are shifted and added to the full score.

Candidates and anchors are packed into blocks of bounded size, and each pair of
blocks is a task's unit of work that reports only its best rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covercast.llm.tables import written
from covercast.session import ship_package

CANDIDATES = 16_384  # rows in a block
ANCHORS = 1_024
TOGETHER = 32  # anchors that share a lookup
MAX_TASKS = 20_000


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Rows of whole numbers; shorter vectors end in zeros, up to a multiple of eight."""
    vectors = vectors.combine_chunks()
    size = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(size), -(-int(size.max(initial=1)) // 8) * 8), np.int64)
    out[np.arange(out.shape[1]) < size[:, None]] = vectors.flatten().to_numpy(False)
    return out


def bit_planes(numbers: np.ndarray) -> np.ndarray:
    """Bytes of eight dimensions each, as (plane, byte, row). The last plane is the sign's."""
    top = int((numbers ^ numbers >> 63).max(initial=0)).bit_length()
    planes = [np.packbits((numbers >> b & 1).astype(np.uint8), axis=1, bitorder="little").T for b in range(top + 1)]
    return np.stack(planes)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each eight dimensions and byte: the sum of each anchor's numbers at the byte's bits."""
    eights = anchors.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(eights), 1, len(anchors)), anchors.dtype)
    for k in range(8):
        sums = np.concatenate([sums, sums + eights[:, k : k + 1]], axis=1)
    return sums


def lookup_scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of all candidates (rows) with all anchors (columns)."""
    total = np.zeros((planes.shape[2], sums.shape[2]), sums.dtype)
    found = np.empty_like(total)
    for i, plane in enumerate(planes[::-1]):
        total <<= 1
        for table, at in zip(sums, plane, strict=False):  # dimensions that one side lacks add nothing
            np.take(table, at, axis=0, out=found, mode="clip")
            total += found
        if i == 0:
            np.negative(total, out=total)
    return total


def _candidate_block(table: pa.Table) -> pa.Table:
    table = table.sort_by([("label", "ascending"), ("vec_id", "ascending")])
    planes = bit_planes(_matrix(table["vector"]))
    return pa.table({
        "block": table["block"][:1], "n_planes": [len(planes)], "planes": [planes.tobytes()],
        "ids": [table["vec_id"].to_numpy().tobytes()], "labels": [table["label"].to_numpy().tobytes()],
    })


def _pack(rows: DataFrame, per_block: int, total: int) -> tuple[DataFrame, int]:
    n = -(-total // per_block)
    return rows.withColumn("block", F.floor(F.rand(7) * n)), n


def _best(score: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the highest scores, ties by smaller id."""
    at = np.arange(len(score))
    if len(score) > count:
        at = np.flatnonzero(score >= np.partition(score, -count)[-count])
    return at[np.lexsort((ids[at], -score[at]))][:count]


def _best_positives(count: int):
    def best(anchor, score, ids, same):
        at = np.arange(same.start, same.stop)
        at = at[ids[at] != anchor["vec_id"]]
        at = at[_best(score[at], ids[at], count)]
        yield None, None, ids[at], score[at]

    return best


def _best_negatives(count: int, low: int, high: int):
    """For each positive, the best rows of other labels within its band of scores."""

    def best(anchor, score, ids, same):
        bands = [(p["id"], p["score"], -(-low * p["score"] // 100), high * p["score"] // 100) for p in anchor["positives"]]
        floor, lowest, highest = min(b[2] for b in bands), min(b[3] for b in bands), max(b[3] for b in bands)
        ok = (score >= floor) & (score <= highest)
        ok[same] = False
        at = np.flatnonzero(ok)
        below = score[at][score[at] <= lowest]
        if len(below) > count:  # every band's best rows score at least as much as these
            at = at[score[at] >= np.partition(below, -count)[-count]]
        at = at[np.lexsort((ids[at], -score[at]))]
        for positive, of, least, most in bands:
            first = np.searchsorted(-score[at], -most)
            taken = at[first : first + count]
            taken = taken[score[taken] >= least]
            yield positive, of, ids[taken], score[taken]

    return best


def _search(best):
    """The best rows of one block of candidates for each anchor of a block."""

    def run(batches):
        for batch in batches:
            for r in batch.select(["n_planes", "planes", "ids", "labels", "anchors"]).to_pylist():
                ids, labels = np.frombuffer(r["ids"], np.int64), np.frombuffer(r["labels"], np.int64)
                planes = np.frombuffer(r["planes"], np.uint8).reshape(r["n_planes"], -1, len(ids))
                out = []
                for i in range(0, len(r["anchors"]), TOGETHER):
                    anchors = r["anchors"][i : i + TOGETHER]
                    numbers = _matrix(pa.chunked_array([pa.array([a["vector"] for a in anchors], pa.list_(pa.int64()))]))
                    largest = int(np.abs(numbers).sum(axis=1).max()) << len(planes)
                    sums = subset_sums(numbers.astype(np.int32 if largest < 1 << 31 else np.int64))
                    scores = np.ascontiguousarray(lookup_scores(sums, planes).T).astype(np.int64)
                    for anchor, score in zip(anchors, scores, strict=True):
                        same = slice(*np.searchsorted(labels, [anchor["label"], anchor["label"] + 1]))
                        for positive, of, found, value in best(anchor, score, ids, same):
                            out += [(anchor["vec_id"], positive, of, a, b) for a, b in zip(found.tolist(), value.tolist(), strict=True)]
                columns = list(zip(*out, strict=True)) or [[]] * 5
                names = ["anchor_id", "positive_id", "positive_score", "id", "score"]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return run


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
    low: int = 30, high: int = 90, scale: int = 256,
) -> DataFrame:
    """The best ``negatives`` for each of an anchor's ``positives``, by exact inner products.

    ``vectors`` has whole-number ``vec_id`` and ``label`` and the array ``embedding``; other columns are not read.
    Components become ``floor(scale * x)``. A negative has another label and scores ``low`` to ``high``
    percent of the positive. Equal scores go by smaller id. Returns ``anchor_id``, ``positive_id``, ``rank``
    (from 1), ``negative_id``, ``positive_score`` and ``negative_score``; positives without such rows have none.

    Rows with a null id, label, vector or component, or one that is not finite, take no part. Of rows with
    equal ids one takes part, the smallest by label and vector. Shorter vectors count as ending in zeros.
    Scores are exact while they fit 63 bits.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("long"))
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    rows = rows.select(
        F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")).alias("row")
    ).groupBy("vec_id").agg(F.min("row").alias("row"))
    rows = written(rows.select("vec_id", "row.*", is_anchor.alias("is_anchor")), "whole-vectors")
    total, n_anchors = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
    blocks, n_blocks = _pack(rows.drop("is_anchor"), CANDIDATES, total)
    blocks = written(
        blocks.groupBy("block").applyInArrow(
            _candidate_block, "block long, n_planes long, planes binary, ids binary, labels binary"
        ),
        "bit-planes",
    )

    def searched(anchors: DataFrame, best) -> DataFrame:
        packed, n = _pack(anchors, ANCHORS, n_anchors)
        packed = packed.groupBy("block").agg(F.collect_list(F.struct(*anchors.columns)).alias("anchors"))
        packed = packed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(max(n_blocks - 1, 0)).cast("long"))))
        pairs = blocks.join(packed, "block").repartition(max(1, min(n * n_blocks, MAX_TASKS)))
        return pairs.mapInArrow(
            _search(best), "anchor_id long, positive_id long, positive_score long, id long, score long"
        )

    def ranked(found: DataFrame, keys: list[str], count: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)

    anchors = rows.filter("is_anchor").drop("is_anchor")
    best = ranked(searched(anchors, _best_positives(positives)), ["anchor_id"], positives)
    best = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    anchors = written(anchors.join(best, "vec_id"), "anchors")
    found = searched(anchors, _best_negatives(negatives, low, high))
    return ranked(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
