"""Operators that treat each text on its own, against plain Python and the tokenizer libraries."""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from covercast.llm import license_scan, quality_rules, sentencepiece_bpe, suffix_tree, token_counts
from covercast.llm.words import find_words

WORD = r"[^\x20\x09-\x0D]+"


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_words_are_those_of_the_pattern(texts):
    words = find_words(pa.array(texts, pa.string()))
    found = [bytes(words.data[a:b]).decode() for a, b in zip(words.start, words.end, strict=True)]
    expected = [re.findall(WORD, x or "") for x in texts]
    assert found == [w for x in expected for w in x]
    assert words.counts.tolist() == [len(x) for x in expected]
    hashes = words.hashes()
    assert len(set(hashes.tolist())) == len(set(found))


def test_hashes_do_not_depend_on_earlier_texts(monkeypatch):
    from covercast.llm import words

    monkeypatch.setitem(words._POWERS, "table", words._POWERS["table"][:1])
    alone = find_words(pa.array(["a b"])).hashes()
    assert (find_words(pa.array(["a b longer"])).hashes()[:2] == alone).all()


def plain_measures(text):
    words = re.findall(WORD, text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    covered = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_quality_measures(docs, texts):
    rows = by_id(quality_rules.text_measures(docs, "doc_id"))
    for i, text in enumerate(texts):
        r = rows[i]
        own = tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
        assert own == plain_measures(text or ""), text


@pytest.mark.parametrize(("k", "n", "p"), [(0, 50, 0.02), (3, 400, 0.02), (10, 2000, 0.01), (7, 100, 0.02), (0, 0, 0.1)])
def test_binomial_tail_is_exact(spark, k, n, p):
    own = spark.range(1).select(
        quality_rules.binomial_tail(F.lit(k).cast("long"), F.lit(n).cast("long"), p)
    ).first()[0]
    exact = sum(math.comb(n, i) * Fraction(p) ** i * (1 - Fraction(p)) ** (n - i) for i in range(k + 1))
    assert own == pytest.approx(1.0 if k >= n * p else float(exact), rel=1e-9)


def test_quality_rules_keep_good_documents_and_catch_bad_ones(spark):
    rng = np.random.default_rng(3)
    words = np.array([f"w{i}" for i in range(500)])
    rows = []
    for i in range(4000):
        bad = i % 5 == 0
        rows.append((i, " ".join(w + ("$$$" if bad else "") for w in rng.choice(words, 40)), "en", int(not bad)))
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    judged = quality_rules.quality_rules(df.drop("quality"), df.select("doc_id", "quality"))
    share = judged.join(df, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept"))
    share = {r["quality"]: r["kept"] for r in share.collect()}
    assert share[1] >= 0.98 and share[0] == 0


def test_quality_rules_without_labels_keep_what_the_base_rule_keeps(odd_docs, spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    rows = quality_rules.quality_rules(odd_docs, none).collect()
    assert len(rows) == odd_docs.count()
    assert all(r["kept"] == (not r["base_failed"]) for r in rows)


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_suffix_tree_scores(docs, texts):
    train = F.col("doc_id") % 4 != 1
    tree, vocabulary = suffix_tree.fit_suffix_tree(docs.filter(train))
    rows = by_id(suffix_tree.suffix_tree_scores(docs, tree, vocabulary))
    tokens = [[*re.findall(WORD, fold(x)), None] for x in texts]
    counts = Counter(t for i, x in enumerate(tokens) if i % 4 != 1 for t in x)
    n, v = sum(counts.values()), len(counts)
    assert (tree.tokens, tree.distinct) == (n, v)
    for i, x in enumerate(tokens):
        assert rows[i]["n_tokens"] == len(x)
        assert rows[i]["n_known"] == sum(t in counts for t in x)
        base = sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (v + 1))) for t in x)
        assert rows[i]["base_score"] == pytest.approx(base)
    # States have negative weights; those of two words are grams of the second length.
    states = {r["gram"] for r in tree.weights.filter("weight < 0").collect()}
    words = {r["word"] for r in vocabulary.collect()} | {int(suffix_tree.BEGIN)}
    assert states & words and states - words


def test_suffix_tree_gives_a_distribution_and_learns_order(spark):
    rows = [(i, "a b c a b c a b d a b c") for i in range(200)] + [(200, "c b a"), (201, "a b c")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    tree, vocabulary = suffix_tree.fit_suffix_tree(df.filter("doc_id < 200"))
    rows = by_id(suffix_tree.suffix_tree_scores(df, tree, vocabulary))
    assert rows[201]["score"] > rows[201]["base_score"] > rows[200]["score"]
    # After "a b", the probabilities of all known words, the end and one unknown word add up to one.
    weights = Counter()
    for r in tree.weights.collect():
        weights[r["gram"]] += r["weight"]
    counts = {r["word"]: r["n"] for r in vocabulary.collect()}
    signed = lambda x: int(np.uint64(x).view(np.int64))
    total = 0.0
    for w in ["a", "b", "c", "d", "", "unknown"]:
        tokens, first = suffix_tree._tokens(pa.array([f"a b {w}"]))
        (_, pairs, *_), (_, triples, *_) = suffix_tree._grams(tokens, first, 3)
        state = {r["gram"]: r["weight"] for r in tree.weights.filter("weight < 0").collect()}
        log_p = math.log10((counts.get(signed(tokens[2]), 0) + 0.5) / tree.norm)
        log_p += state.get(signed(tokens[1]), 0) + state.get(signed(pairs[1]), 0)  # contexts "b" and "a b"
        log_p += weights[signed(pairs[2])] - state.get(signed(pairs[2]), 0) + weights[signed(triples[1])]
        total += 10**log_p
    assert total == pytest.approx(1, abs=1e-9)


def test_suffix_tree_tests_the_same_contexts_in_a_large_corpus(spark):
    # Made-up words: 30 texts with a fixed order, then the same among five million other words.
    order = spark.range(30).selectExpr("id AS doc_id", "'red green blue' AS text")
    other = spark.range(500).selectExpr("id + 100 AS doc_id", "repeat('grey ', 10000) AS text")
    for df in (order, order.union(other)):
        tree, vocabulary = suffix_tree.fit_suffix_tree(df)
        row = suffix_tree.suffix_tree_scores(order.limit(1), tree, vocabulary).first()
        assert row["score"] > row["base_score"] + 1.5
        assert row["score"] > -4


def test_suffix_tree_without_training_texts(odd_docs):
    tree, vocabulary = suffix_tree.fit_suffix_tree(odd_docs.filter("false"))
    rows = suffix_tree.suffix_tree_scores(odd_docs, tree, vocabulary).collect()
    assert len(rows) == odd_docs.count()
    assert all(r["n_known"] == 0 and r["score"] == r["base_score"] for r in rows)


def test_token_counts_equal_the_library_and_fill_the_cache(docs, texts, spark, scratch):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    for _ in range(2):  # the second run finds all counts in the cache
        rows = by_id(token_counts.token_counts(docs, file, scratch))
        for i, x in enumerate(texts):
            assert rows[i]["n_tokens"] == len(library.encode(x or "", add_special_tokens=False)), x
            assert rows[i]["n_bytes"] == len((x or "").encode())
        assert spark.read.parquet(scratch).count() == len({x or "" for x in texts})


def test_token_counts_keep_repeated_rows(odd_docs, scratch):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert token_counts.token_counts(odd_docs, file, scratch).count() == odd_docs.count()


def test_license_phrases_and_misspelt_notices(spark):
    texts = [
        "Released under the MIT License.", "MIT-License! and the apache  license; mit license",
        "Relesed under the MIT Licence", "permit license, mit licenses", None, "",
        "é This work is licensed under the GNU General Public License, version 3.", "Licensed under CC BY-NC 4.0.",
        "nothing of the kind " * 500,
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = by_id(license_scan.license_matches(df))
    exact = {i: [(m["label"], m["first_word"]) for m in r["matches"] if m["exact"]] for i, r in rows.items()}
    assert exact[0] == [("mit", 3)]
    assert sorted(exact[1]) == [("apache", 4), ("mit", 0), ("mit", 6)]
    assert not exact[2] and not exact[3] and not exact[4] and not exact[5]
    assert exact[6] == [("gpl", 8)]
    found = {i: {m["label"] for m in r["matches"]} for i, r in rows.items()}
    assert found[2] == {"mit"} and found[7] == {"cc"} and not found[3] and not found[8]
    misspelt = rows[2]["matches"][0]
    assert (misspelt["first_word"], misspelt["last_word"], misspelt["edits"]) == (0, 4, 2)
    assert rows[8]["n_words"] == 2000


def test_sentencepiece_equals_the_library(docs, texts, odd_docs):
    import sentencepiece

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    rows = by_id(sentencepiece_bpe.encode_and_decode(docs, file))
    for i, x in enumerate(texts):
        ids = library.encode(x or "", add_bos=True, add_eos=True)
        assert np.frombuffer(rows[i]["ids"], "<u4").tolist() == ids, x
        assert rows[i]["decoded"] == library.decode(ids)
    assert sentencepiece_bpe.encode_and_decode(odd_docs, file).count() == odd_docs.count()
