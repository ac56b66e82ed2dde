"""Document quality by attention-based multiple-instance learning.

A label says whether a document is good, not which part makes it so. Each passage
of 50 words is encoded as numbers (shares of character classes, word lengths,
repetition) and through a small hidden layer. A gated attention layer learns how much
weight each passage deserves, and the weighted mean of the passages' codes
decides the score. Labels, languages, sources and ids are never inputs.

The network is fitted on at most ``MAX_FITTED`` labelled documents, chosen by a
hash of their id; every document is scored whole.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covercast.llm.words import LOWER, find_words, text_slices
from covercast.session import ship_package

PASSAGE = 50
MAX_FITTED = 20_000
HIDDEN, GATE = 16, 8

_GROUPS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".,", "!", "?",
           "|", "#$%&*", "<>{}[]()", ":;'\"-", "@/\\=_~^+`"]
_CLASS = np.full(256, len(_GROUPS), np.int64)  # other control characters
_CLASS[128:] = len(_GROUPS) + 1
for _i, _group in enumerate(_GROUPS):
    _CLASS[[ord(c) for c in _group]] = _i
N_CLASSES = len(_GROUPS) + 2
N_FEATURES = N_CLASSES + 4


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and where each text's passages begin.

    A text without words is one passage of zeros.
    """
    words = find_words(texts)
    counts = words.counts
    n = np.maximum(-(-counts // PASSAGE), 1)
    first = np.insert(np.cumsum(n), 0, 0)
    place = np.arange(counts.sum()) - np.repeat(words.first[:-1], counts)
    passage = np.repeat(first[:-1], counts) + place // PASSAGE
    total = np.bincount(passage, minlength=first[-1])

    # A byte belongs to the passage of the latest word of its text.
    mark = np.zeros(len(words.data) + 1, np.int64)
    mark[words.start] = passage - np.insert(passage[:-1], 0, 0) if len(passage) else 0
    owner = np.cumsum(mark)[:-1]
    owner = np.maximum(owner, np.repeat(first[:-1], np.diff(words.offsets)))
    classes = np.bincount(owner * N_CLASSES + _CLASS[words.data], minlength=first[-1] * N_CLASSES).reshape(-1, N_CLASSES)

    size = (words.end - words.start).astype(float)
    words.data = LOWER[words.data]
    hashes = words.hashes()
    order = np.lexsort([hashes, passage])
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (passage[order][1:] != passage[order][:-1])
    whole = np.maximum(total, 1)
    mean = np.bincount(passage, size, first[-1]) / whole
    spread = np.sqrt(np.maximum(np.bincount(passage, size**2, first[-1]) / whole - mean**2, 0))
    features = np.column_stack(
        [
            np.sqrt(classes / np.maximum(classes.sum(axis=1, keepdims=True), 1)),
            np.log1p(mean),
            np.log1p(spread),
            np.bincount(passage[order], new, first[-1]) / whole,
            total / PASSAGE,
        ]
    )
    return features.astype(np.float32), first


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionNetwork:
    """Gated attention over a document's passages, with its own gradients."""

    def __init__(self, features: np.ndarray, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = features.mean(axis=0), features.std(axis=0) + 1e-3
        w = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape)
        self.p = {"E": w(features.shape[1], HIDDEN), "e": np.zeros(HIDDEN), "V": w(HIDDEN, GATE), "U": w(HIDDEN, GATE),
                  "a": w(GATE), "c": w(HIDDEN), "b": np.zeros(1)}

    def forward(self, features: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        p, begin, n = self.p, first[:-1], np.diff(first)
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        code = np.tanh(x @ p["E"] + p["e"])
        value, gate = np.tanh(code @ p["V"]), _sigmoid(code @ p["U"])
        logit = (value * gate) @ p["a"]
        weight = np.exp(logit - np.repeat(np.maximum.reduceat(logit, begin), n))
        weight /= np.repeat(np.add.reduceat(weight, begin), n)
        document = np.add.reduceat(code * weight[:, None], begin)
        return {"x": x, "code": code, "value": value, "gate": gate, "weight": weight, "document": document,
                "score": _sigmoid(document @ p["c"] + p["b"])}

    def gradients(self, features: np.ndarray, first: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss."""
        p, f, n = self.p, self.forward(features, first), np.diff(first)
        wrong = (f["score"] - label) / len(label)
        of_document = np.repeat(wrong[:, None] * p["c"], n, axis=0)
        of_weight = (of_document * f["code"]).sum(axis=1)
        mean = np.repeat(np.add.reduceat(of_weight * f["weight"], first[:-1]), n)
        of_logit = f["weight"] * (of_weight - mean)
        of_value = of_logit[:, None] * p["a"] * f["gate"] * (1 - f["value"] ** 2)
        of_gate = of_logit[:, None] * p["a"] * f["value"] * f["gate"] * (1 - f["gate"])
        of_code = of_document * f["weight"][:, None] + of_value @ p["V"].T + of_gate @ p["U"].T
        of_code *= 1 - f["code"] ** 2
        return {"E": f["x"].T @ of_code, "e": of_code.sum(axis=0), "V": f["code"].T @ of_value, "U": f["code"].T @ of_gate,
                "a": (f["value"] * f["gate"]).T @ of_logit, "c": f["document"].T @ wrong, "b": wrong.sum(keepdims=True)}

    def fit(self, features: np.ndarray, first: np.ndarray, label: np.ndarray, rounds: int = 40, batch: int = 512) -> None:
        """Adam over shuffled batches of documents."""
        rng, step = np.random.default_rng(1), 0
        m, v = ({k: np.zeros_like(x) for k, x in self.p.items()} for _ in range(2))
        for _ in range(rounds):
            order = rng.permutation(len(label))
            for i in range(0, len(order), batch):
                docs, step = order[i : i + batch], step + 1
                n = np.diff(first)[docs]
                begin = np.insert(np.cumsum(n), 0, 0)
                rows = np.arange(n.sum()) - np.repeat(begin[:-1], n) + np.repeat(first[docs], n)
                for k, g in self.gradients(features[rows], begin, label[docs]).items():
                    g = g + 1e-5 * self.p[k]
                    m[k] = 0.9 * m[k] + 0.1 * g
                    v[k] = 0.99 * v[k] + 0.01 * g * g
                    self.p[k] = self.p[k] - 0.01 * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.99**step)) + 1e-8)


def _passages(batches):
    for batch in text_slices(batches):
        features, first = encode_passages(batch.column("text"))
        column = pa.array([x.tobytes() for x in np.split(features, first[1:-1])], pa.binary())
        yield pa.RecordBatch.from_arrays([column, batch.column("quality")], ["passages", "quality"])


def fit_quality_classifier(docs: DataFrame, labels: DataFrame) -> AttentionNetwork:
    """Learn from the texts of ``docs`` that ``labels`` (``doc_id``, ``quality``: 1 good, 0 bad) covers.

    Null ids and labels are skipped; an id with several labels is bad if any
    says so. Without any labelled text, every score is 0.5.
    """
    ship_package(docs.sparkSession)
    labels = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("quality")
    )
    share = min(1.0, MAX_FITTED / max(labels.count(), 1))
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # At most about MAX_FITTED rows of two numbers, so small enough to send to every task.
    chosen = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = chosen.mapInArrow(_passages, "passages binary, quality int").toPandas()
    if not len(rows):
        network = AttentionNetwork(np.zeros((1, N_FEATURES)))
        network.p["c"] *= 0
        return network
    passages = [np.frombuffer(x, np.float32).reshape(-1, N_FEATURES) for x in rows["passages"]]
    first = np.insert(np.cumsum([len(x) for x in passages]), 0, 0)
    network = AttentionNetwork(np.concatenate(passages))
    network.fit(np.concatenate(passages), first, rows["quality"].to_numpy(float))
    return network


def _score(network_sent, batches):
    for batch in text_slices(batches):
        score = network_sent.value.forward(*encode_passages(batch.column("text")))["score"]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], [*batch.schema.names, "score"])


def quality_scores(docs: DataFrame, network: AttentionNetwork) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, higher for better texts; an existing ``score`` is replaced.

    Null and empty texts are scored as one empty passage.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.drop("score")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(partial(_score, spark.sparkContext.broadcast(network)), f"{fields}, score double")
