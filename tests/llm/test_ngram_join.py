"""Classes of similar documents against a comparison of all pairs."""

import random
import re

import pytest

from covercast.llm.ngram_join import ngram_jaccard_classes


def plain_sets(texts, n):
    out = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        runs = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        out.append(set(runs or ([tuple(words)] if words else [])))
    return out


def plain_classes(ids, sets, percent):
    label = list(range(len(sets)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                label[root(a)] = root(b)
    named = {}
    for i in range(len(sets)):
        named.setdefault(root(i), []).append(ids[i])
    least = {r: min((x for x in found if x is not None), default=None) for r, found in named.items()}
    return sorted(((ids[i], len(s), least[root(i)]) for i, s in enumerate(sets)), key=str)


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice("pqrst") * rng.randint(1, 5)
    return " ".join(words)


@pytest.fixture(scope="module")
def copies(texts):
    """Made-up documents: chains and clouds of near copies, and documents that share a passage."""
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdefg", k=4)) for _ in range(500)]
    text = lambda k: rng.choices(vocabulary, k=k)
    out = list(texts)
    for size in (12, 60, 200):
        base = text(size)
        out += [edited(rng, base, rng.randint(0, size // 20)) for _ in range(40)]  # a cloud around one text
        chain = base = text(size)
        for _ in range(15):  # each like the one before, the last unlike the first
            chain = edited(rng, chain, max(1, size // 60)).split(" ")
            out.append(" ".join(chain))
        out += [" ".join(base[: size - cut]) for cut in range(0, size // 2, max(1, size // 12))]
    passage = text(40)
    out += [" ".join([*text(rng.randint(0, 60)), *passage, *text(rng.randint(0, 20))]) for _ in range(40)]
    return out


@pytest.mark.parametrize(("n", "percent"), [(5, 80), (2, 55), (1, 100)])
def test_equals_all_pairs(spark, copies, n, percent):
    docs = spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string").repartition(4)
    found = sorted((tuple(r) for r in ngram_jaccard_classes(docs, n, percent).collect()), key=str)
    assert found == plain_classes(range(len(copies)), plain_sets(copies, n), percent)


def test_odd_and_empty_tables(spark, odd_docs):
    rows = odd_docs.select("doc_id", "text").collect()
    found = sorted((tuple(r) for r in ngram_jaccard_classes(odd_docs).collect()), key=str)
    assert found == plain_classes([r.doc_id for r in rows], plain_sets([r.text for r in rows], 5), 80)
    assert ngram_jaccard_classes(odd_docs.limit(0)).count() == 0
