"""Scores of the suffix tree against one built with plain dictionaries."""

import math
import random
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from covercast.llm import suffix_tree
from covercast.llm.suffix_tree import fit_suffix_tree, suffix_tree_scores

BEGIN, END = "<begin>", "<end>"


def tokens(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), END]


class PlainTree:
    def __init__(self, texts, depth, least):
        self.depth = depth
        self.words = Counter(w for t in texts for w in tokens(t))
        self.total = sum(self.words.values())
        counts = Counter()
        for text in texts:
            row = [BEGIN, *tokens(text)]
            counts.update(tuple(row[i : i + n]) for n in range(1, depth + 2) for i in range(len(row) - n + 1))
        after = defaultdict(dict)
        for gram, n in counts.items():
            if len(gram) > 1 and n >= least:
                after[gram[:-1]][gram[-1]] = n
        self.states = {}
        for context in sorted(after, key=len):
            next_, total = after[context], counts[context]
            parent = {w: self.p(context[1:], w) for w in next_}
            rest = total - sum(next_.values())
            gain = sum(n * math.log(n / total / parent[w]) for w, n in next_.items())
            if rest:
                gain += rest * math.log(rest / total / max(1 - sum(parent.values()), 1e-12))
            if gain > 0.5 * len(next_) * math.log(self.total):
                self.states[context] = (next_, total, rest + 1)

    def p(self, context, word):
        if not context:
            return (self.words[word] + 0.5) / (self.total + 0.5 * (len(self.words) + 1))
        parent = self.p(context[1:], word)
        if context not in self.states:
            return parent
        next_, total, rest = self.states[context]
        return (next_.get(word, 0) + rest * parent) / (total + 1)

    def score(self, text):
        row = [BEGIN, *tokens(text)]
        return sum(math.log10(self.p(tuple(row[max(0, i - self.depth) : i]), row[i])) for i in range(1, len(row)))


@pytest.mark.parametrize(("depth", "least", "sent"), [(2, 2, 1e-3), (3, 2, 1.0), (1, 5, 0.0)])
def test_equals_a_plain_tree(spark, texts, monkeypatch, depth, least, sent):
    monkeypatch.setattr(suffix_tree, "SENT_SHARE", sent)  # some, none or all weights are sent to the executors
    monkeypatch.setattr(suffix_tree, "GRAMS_PER_PART", 1000)
    rng = random.Random(1)
    follow = {w: rng.sample("abcdefghij", 2) for w in "abcdefghij"}  # made-up texts in which words depend on the last one
    walk = ["a"]
    for _ in range(6000):
        walk.append(rng.choice(follow[walk[-1]]))
    learnt = [*texts, *(" ".join(walk[i : i + 60]) for i in range(0, 6000, 60)), *["the same few words again"] * 30]
    plain = PlainTree(learnt, depth, least)
    assert {len(context) for context in plain.states} == set(range(1, depth + 1))
    tree, vocabulary = fit_suffix_tree(spark.createDataFrame([(x,) for x in learnt], "text string"), depth, least)
    asked = [*learnt[::3], "words never seen", "the same few new words again"]
    docs = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    found = {r.doc_id: r.score for r in suffix_tree_scores(docs, tree, vocabulary, depth).collect()}
    assert found == pytest.approx({i: plain.score(x) for i, x in enumerate(asked)})


def test_looking_up_grams_gives_one_row_a_part_not_one_a_text():
    texts = pa.array([f"w{i % 50} w{i % 7} w{i}" for i in range(400)])
    batch = pa.RecordBatch.from_arrays([texts, texts, pa.array(range(400))], ["doc_id", "text", "row"])
    word = np.unique(suffix_tree._tokens(texts)[0])
    known = pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array([1] * len(word)), pa.array([0.0] * len(word))], ["gram", "n", "weight"])
    none = SimpleNamespace(value=(np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0)))
    every = SimpleNamespace(value=np.full(64, 2**64 - 1, np.uint64))
    asked = pa.Table.from_batches(suffix_tree._score(none, every, 2, -5.0, 10)([batch]))
    weights = pa.Table.from_batches(suffix_tree._packed_weights(10)([known]))
    parts = [[x.filter(pc.equal(x["part"], i)) for x in (asked, weights)] for i in range(10)]
    added = pa.concat_tables([suffix_tree._add_rare(*x) for x in parts])
    assert added.num_rows == 11
    found = suffix_tree._totals(added).to_pydict()
    assert found["doc_id"] == texts.to_pylist() and found["n_tokens"] == found["n_known"] == [4] * 400
    assert found["base_score"] == found["score"] == pytest.approx([4 * (math.log10(3) - 5)] * 400)


def test_counted_grams_are_stored_before_they_are_joined(spark, monkeypatch):
    """Neither the packed grams of the texts nor the table of repeated ones is on disk beside the join's exchanges."""
    texts = spark.createDataFrame([("a b c a b c",), ("b c a b",)], "text string")
    plans, tables = [], []

    class Watched(suffix_tree.Scratch):
        def written(self, df, name):
            if name == "grams":
                plans.append(df._jdf.queryExecution().executedPlan().toString())
                tables.append({x for scratch in made for x in scratch._paths})
            return super().written(df, name)

        def __init__(self, session):
            super().__init__(session)
            made.append(self)

    made = []
    monkeypatch.setattr(suffix_tree, "Scratch", Watched)
    suffix_tree.fit_suffix_tree(texts)
    assert len(plans) == 2 and not any("FlatMapGroupsInArrow" in plan for plan in plans)
    assert all("counted" in left and "repeated" not in left for left in tables)
