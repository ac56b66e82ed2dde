"""Removal of passages that repeat, within and across documents.

Of every run of ``window`` words that occurs more than once, the first
occurrence stays (smallest document id, then earliest place) and the words of
all others go.

Most runs occur once and need no exact comparison. Documents are packed into
blocks of some megabytes. Each block sends a count-min sketch of its runs; the
merged sketch never underestimates, so runs that it counts once are unique.
Only the others are grouped exactly, by their 64-bit hashes (two different runs
share one with a chance of 2^-64), to find which block holds the first one.

A sketch as wide as the corpus doesn't fit in any one process. It is cut into
slices of fixed size, merged slice by slice, and each block gets back only the
answers for its own runs. What is sent is packed: about three bytes a run for
the sketch, nine for an exact comparison.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covercast.llm.tables import written
from covercast.llm.words import Words, find_words, mix, text_slices
from covercast.session import ship_package

BLOCK_BYTES = 8 << 20
SLICE_BITS = 24  # a slice of the sketch has 2^24 cells
SLICE_RUNS = 1 << 21
ROWS = 2  # of the sketch
_SEEDS = (np.uint64(1), np.uint64(0xC2B2AE3D27D4EB4F))


def pack(values: np.ndarray) -> bytes:
    """Unsigned numbers, compressed after sorting their bytes by significance."""
    width = max(1, (int(values.max()).bit_length() + 7) // 8) if len(values) else 1
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T)
    size = len(values).to_bytes(8, "little") + bytes([width])
    return size + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    n, width = int.from_bytes(data[:8], "little"), data[8]
    planes = np.frombuffer(pa.decompress(data[9:], n * width, codec="zstd", asbytes=True), np.uint8)
    out = np.zeros((n, 8), np.uint8)
    out[:, :width] = planes.reshape(width, n).T
    return out.view("<u8").ravel().astype(np.uint64)


def pack_sorted(values: np.ndarray) -> bytes:
    return pack(np.diff(values, prepend=values.dtype.type(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data), dtype=np.uint64)


def _blocks(batches):
    """Documents in blocks, each ordered by id; null ids come last."""
    for batch in text_slices(batches, BLOCK_BYTES):
        batch = batch.take(pc.sort_indices(batch, sort_keys=[("doc_id", "ascending")]))
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_batch(batch)
        n = int(find_words(batch.column("text")).first[-1])
        yield pa.RecordBatch.from_arrays(
            [pa.array([sink.getvalue().to_pybytes()], pa.binary()), pa.array([n])], ["pack", "n_words"]
        )


def _open(pack_: bytes, window: int) -> tuple[pa.RecordBatch, Words, np.ndarray, np.ndarray]:
    """A block's rows, their words, and the first word and hash of each run."""
    batch = pa.ipc.open_stream(pack_).read_next_batch()
    words = find_words(batch.column("text"))
    return batch, words, *words.windows(words.hashes(), window)


def _cells(hashes: np.ndarray, row: int, bits: int) -> np.ndarray:
    return mix(hashes ^ _SEEDS[row]) >> np.uint64(64 - bits)


def _ranges(values: np.ndarray, bits: int):
    """Cut sorted values into slices that differ above the lowest ``bits`` bits."""
    if len(values):
        part = values >> np.uint64(bits)
        at = np.flatnonzero(np.diff(part, prepend=part[0] + np.uint64(1)))
        for a, b in zip(at, [*at[1:], len(values)], strict=True):
            yield int(part[a]), a, b


def _sketch(window: int, bits: int):
    """Each block's sketch: the cells it has in each slice, with an odd number for a count over one."""

    def run(batches):
        for batch in batches:
            for block, data in zip(batch.column("block").to_pylist(), batch.column("pack"), strict=True):
                hashes = _open(data.as_buffer(), window)[3]
                out = []
                for row in range(ROWS):
                    cells, n = np.unique(_cells(hashes, row, bits), return_counts=True)
                    marked = cells * np.uint64(2) + (n > 1).astype(np.uint64)
                    for part, a, b in _ranges(cells, SLICE_BITS):
                        out.append((row, part, block, pack_sorted(marked[a:b] - np.uint64(part << SLICE_BITS + 1))))
                yield pa.RecordBatch.from_pandas(
                    pd.DataFrame(out, columns=["row", "part", "block", "cells"]),
                    pa.schema([("row", pa.int32()), ("part", pa.int64()), ("block", pa.int64()), ("cells", pa.binary())]),
                    preserve_index=False,
                )

    return run


def _merge(rows: pd.DataFrame) -> pd.DataFrame:
    """Add up one slice, and tell each block which of its cells were met twice or more."""
    total = np.zeros(1 << SLICE_BITS, np.uint8)
    for data in rows["cells"]:
        marked = unpack_sorted(data)
        cells = (marked >> np.uint64(1)).astype(np.int64)
        total[cells] = np.minimum(total[cells] + 1 + (marked & np.uint64(1)).astype(np.uint8), 2)
    answers = [
        np.packbits(total[(unpack_sorted(x) >> np.uint64(1)).astype(np.int64)] > 1).tobytes() for x in rows["cells"]
    ]
    return pd.DataFrame({"block": rows["block"], "row": rows["row"], "part": rows["part"], "repeated": answers})


def _candidates(window: int, bits: int, slice_bits: int):
    """Runs that the merged sketch counts twice or more, with the first document that has each."""

    def run(batches):
        for batch in batches:
            for r in batch.to_pylist():
                rows, words, first, hashes = _open(r["pack"], window)
                repeated = np.ones(len(hashes), bool)
                answers = {(x["row"], x["part"]): x["repeated"] for x in r["answers"] or []}
                for row in range(ROWS):
                    cells, which = np.unique(_cells(hashes, row, bits), return_inverse=True)
                    twice = np.zeros(len(cells), bool)
                    for part, a, b in _ranges(cells, SLICE_BITS):
                        twice[a:b] = np.unpackbits(np.frombuffer(answers[row, part], np.uint8), count=b - a)
                    repeated &= twice[which]
                hashes, at = np.unique(hashes[repeated], return_index=True)
                ids = pc.fill_null(rows.column("doc_id"), 2**63 - 1).to_numpy(False)
                doc = np.searchsorted(words.first, first[repeated][at], "right") - 1
                low = int(ids.min())
                out = [
                    (part, r["block"], pack_sorted(hashes[a:b]), low, pack((ids[doc[a:b]] - low).astype(np.uint64)))
                    for part, a, b in _ranges(hashes, 64 - slice_bits)
                ]
                yield pa.RecordBatch.from_pandas(
                    pd.DataFrame(out, columns=["part", "block", "runs", "low", "docs"]),
                    pa.schema([("part", pa.int64()), ("block", pa.int64()), ("runs", pa.binary()), ("low", pa.int64()), ("docs", pa.binary())]),
                    preserve_index=False,
                )

    return run


def _later(rows: pd.DataFrame) -> pd.DataFrame:
    """For one slice of runs: what each block has although another block has it earlier."""
    rows = rows.sort_values("block")
    runs = [unpack_sorted(x) for x in rows["runs"]]
    docs = [unpack(x).astype(np.int64) + low for x, low in zip(rows["docs"], rows["low"], strict=True)]
    block = np.repeat(np.arange(len(rows)), [len(x) for x in runs])
    runs, docs = np.concatenate(runs), np.concatenate(docs)
    order = np.lexsort([docs, runs])
    again = np.zeros(len(runs), bool)
    again[order[1:]] = runs[order[1:]] == runs[order[:-1]]
    found = [pack_sorted(runs[again & (block == i)]) for i in np.unique(block[again])]
    return pd.DataFrame({"block": rows["block"].to_numpy()[np.unique(block[again])], "later": found})


def _remove(window: int, names: list[str]):
    """The blocks' documents without the words of later occurrences."""

    def run(batches):
        for batch in batches:
            for r in batch.to_pylist():
                rows, words, first, hashes = _open(r["pack"], window)
                unique, at = np.unique(hashes, return_index=True)
                later = np.ones(len(hashes), bool)
                later[at] = False  # the first of the block
                if r["later"]:
                    elsewhere = np.concatenate([unpack_sorted(x) for x in r["later"]])
                    later[at[np.searchsorted(unique, elsewhere)]] = True
                edge = np.zeros(len(words.start) + 1, np.int64)
                np.add.at(edge, first[later], 1)
                np.add.at(edge, first[later] + window, -1)
                removed = np.cumsum(edge)[:-1] > 0
                yield from _without(rows, words, removed, names)

    return run


def _without(rows: pa.RecordBatch, words: Words, removed: np.ndarray, names: list[str]):
    """Drop each removed word with the white space after it."""
    owner = np.repeat(words.offsets[1:], words.counts)
    following = np.append(words.start[1:], words.offsets[-1])
    step = np.zeros(len(words.data) + 1, np.int8)
    np.add.at(step, words.start[removed], 1)
    np.add.at(step, np.minimum(following, owner)[removed], -1)
    kept = np.cumsum(step, dtype=np.int8)[:-1] == 0
    offsets = np.insert(np.cumsum(kept), 0, 0)[words.offsets]
    text = pa.LargeStringArray.from_buffers(
        rows.num_rows, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(words.data[kept])
    )
    total = np.insert(np.cumsum(removed), 0, 0)[words.first]
    new = {"text": text.cast(pa.string()), "n_words": pa.array(words.counts), "n_removed": pa.array(np.diff(total))}
    whole = pa.RecordBatch.from_arrays([new.get(n, None) if n in new else rows.column(n) for n in names], names)
    yield from text_slices([whole])


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and the counts ``n_words`` and ``n_removed``.

    ``docs`` has a whole-number ``doc_id``, ``text`` and any other columns,
    which stay (columns named like the two counts are replaced). Words are
    separated by ASCII white space; what is left of a text keeps its own
    spacing. Null texts become empty. Texts shorter than the window are never
    changed. Rows with equal ids count in storage order, null ids as the last.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.drop("n_words", "n_removed").withColumn("doc_id", F.col("doc_id").cast("long"))
    names = [*docs.columns, "n_words", "n_removed"]
    blocks = docs.mapInArrow(_blocks, "pack binary, n_words long")
    blocks = written(blocks.withColumn("block", F.monotonically_increasing_id()), "blocks")
    n = max(1, blocks.agg(F.sum("n_words")).first()[0] or 0)
    bits = max(SLICE_BITS, math.ceil(math.log2(3 * n)))

    cells = blocks.mapInArrow(_sketch(window, bits), "row int, part long, block long, cells binary")
    answers = cells.groupBy("row", "part").applyInPandas(_merge, "block long, row int, part long, repeated binary")
    answers = answers.groupBy("block").agg(F.collect_list(F.struct("row", "part", "repeated")).alias("answers"))
    runs = blocks.join(answers.hint("shuffle_hash"), "block").select("block", "pack", "answers").mapInArrow(
        _candidates(window, bits, (n // SLICE_RUNS).bit_length() + 1), "part long, block long, runs binary, low long, docs binary"
    )
    later = runs.groupBy("part").applyInPandas(_later, "block long, later binary")
    later = later.groupBy("block").agg(F.collect_list("later").alias("later"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema) + ", n_words long, n_removed long"
    return blocks.join(later.hint("shuffle_hash"), "block", "left").select("pack", "later").mapInArrow(
        _remove(window, names), schema
    )
