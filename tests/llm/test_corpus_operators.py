"""Operators that compare documents, against brute force; models, by held-out accuracy."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from covercast.llm import decontamination, quality_classifier, simhash, substring_dedup, transcripts
from covercast.llm.components import connected_components

WORD = r"[^\x20\x09-\x0D]+"


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def plain_removal(texts, size=20):
    seen, out = set(), []
    for text in texts:
        words = re.findall(WORD, text or "")
        gone = set()
        for i in range(len(words) - size + 1):
            window = tuple(words[i : i + size])
            if window in seen:
                gone.update(range(i, i + size))
            seen.add(window)
        out.append((len(words), len(gone), [w for i, w in enumerate(words) if i not in gone]))
    return out


def test_repeated_passages_go_and_first_ones_stay(docs, texts, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 3000)
    rows = by_id(substring_dedup.remove_repeated_passages(docs))
    assert len(rows) == len(texts)
    for i, (n, gone, kept) in enumerate(plain_removal(texts)):
        assert (rows[i]["n_words"], rows[i]["n_removed"]) == (n, gone), i
        assert re.findall(WORD, rows[i]["text"]) == kept
        if not gone:
            assert rows[i]["text"] == (texts[i] or "")


def test_removal_of_odd_rows_and_empty_tables(odd_docs):
    out = substring_dedup.remove_repeated_passages(odd_docs)
    assert set(out.columns) == set(odd_docs.columns)
    assert out.count() == odd_docs.count()
    assert substring_dedup.remove_repeated_passages(odd_docs.filter("false")).count() == 0


def test_packed_numbers_come_back():
    for values in (np.zeros(0, np.uint64), np.array([0, 0, 5, 2**64 - 1], np.uint64), np.arange(1000, dtype=np.uint64)):
        assert (substring_dedup.unpack_sorted(substring_dedup.pack_sorted(values)) == values).all()


def plain_fingerprint(text):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(links, n):
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(label[a], label[b])
            changed |= label[a] != least or label[b] != least
            label[a] = label[b] = least
    return label


def test_near_duplicates_equal_brute_force(spark, texts, monkeypatch):
    monkeypatch.setattr(simhash, "LEAF", 20)
    rng = random.Random(2)
    base = [x for x in texts if x and len(x) > 300]
    for text in base[:30]:
        words = text.split()
        for _ in range(4):
            words[rng.randrange(len(words))] = "changed"
            texts = [*texts, " ".join(words)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = by_id(simhash.near_duplicate_components(df))
    prints = [plain_fingerprint(x) for x in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    expected = plain_components(links, len(texts))
    assert any(i != c for i, c in enumerate(expected))
    for i in range(len(texts)):
        assert int(rows[i]["fingerprint"], 16) == prints[i]
        assert rows[i]["component_id"] == expected[i]


def test_routing_brings_every_near_pair_together():
    rng = np.random.default_rng(4)
    bits = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (3000, 4)).astype(np.uint64), axis=1)
    tree = simhash.fit_tree(bits[:500], 5)
    index, leaf, home = simhash.route(np.concatenate([bits, bits ^ flips]), tree, 4)
    assert home.sum() == 6000
    lives = dict(zip(index[home].tolist(), leaf[home].tolist(), strict=True))
    visits = set(zip(index.tolist(), leaf.tolist(), strict=True))
    assert all((i, lives[i + 3000]) in visits or (i + 3000, lives[i]) in visits for i in range(3000))


def test_near_fingerprints_share_a_leaf_without_visits():
    rng = np.random.default_rng(5)
    bits = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (3000, 4)).astype(np.uint64), axis=1)
    together, compared = np.zeros(3000, bool), 0
    for part in simhash.PARTS:
        tree = simhash.fit_tree(bits[:500] & part, 5)
        index, leaf, _ = simhash.route(np.concatenate([bits, bits ^ flips]) & part, tree, simhash.part_radius(4))
        assert sorted(index) == list(range(6000))
        leaf = leaf[np.argsort(index)]
        together |= (flips & part == 0) & (leaf[:3000] == leaf[3000:])
        compared += 3000 - len(np.unique(bits & part))
    assert together.all()
    assert compared < 100


@pytest.mark.parametrize("distance", [0, 4, 5, 9])
def test_part_radius_holds_for_the_two_nearest_parts(distance):
    rng = np.random.default_rng(6)
    for _ in range(500):
        flips = sum(1 << int(i) for i in rng.choice(64, distance, replace=False))
        assert min((flips & int(part)).bit_count() for part in simhash.PARTS) <= simhash.part_radius(distance)


def test_near_pairs_link_only_equal_keys():
    bits = np.array([0, 1, 3, 2**40 - 1, 1, 7], np.uint64)
    a, b = simhash.near_pairs(bits, np.array([5, 5, 5, 5, 6, 6], np.uint64), 1)
    groups = {frozenset(x) for x in zip(a.tolist(), b.tolist(), strict=True)}
    assert groups == {frozenset({0, 1}), frozenset({0, 2})}


def test_near_duplicates_of_odd_rows(odd_docs):
    assert simhash.near_duplicate_components(odd_docs).count() == odd_docs.count()
    assert simhash.near_duplicate_components(odd_docs.filter("false")).count() == 0


def test_one_row_of_each_group_stays_also_with_repeated_and_null_ids(spark):
    # Made-up texts; "b" has an id that a copy of "a" has too.
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(60)) for x in "abcd")
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (None, d), (None, d), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r["text"][0], r["doc_id"]) for r in kept.collect()) == [("a", 1), ("b", 2), ("c", 3), ("d", None)]


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1400)] + [(5000, 5000)]
    rows = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert all(rows[i] == 0 for i in range(301))
    assert all(rows[i] == 1000 for i in range(1000, 1400))


def plain_shingles(text):
    words = re.findall("[a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_contained_items_equal_brute_force(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(2000)]
    sentence = lambda n: " ".join(rng.choices(words, k=n))
    items = [sentence(n) for n in (1, 3, 5, 6, 15, 20, 36, 37, 70, 150, 400)] + [None, "", "?!"]
    docs = [sentence(rng.choice([0, 3, 50, 400, 6000])) for _ in range(60)] + [None, items[0], items[1].upper()]
    for item in [x for x in items if x and len(x) > 20]:
        part = item.split()
        docs += [f"{sentence(n)}, {item.title()}! {sentence(3 * n)}" for n in (0, 15, 16, 17, 3000)]
        docs += [f"{sentence(40)} {' '.join(part[: int(len(part) * share)])} {sentence(9)}" for share in (0.5, 0.9)]
    a = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    b = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.contained_items(a, b).collect()}
    expected = set()
    plain = lambda x: " ".join(["", *re.findall("[^\\W_]+", (x or "").lower()), ""])
    for j, item in enumerate(items):
        wanted = plain_shingles(item)
        for i, doc in enumerate(docs):
            if wanted and len(plain(item).split()) < 5:
                if plain(item) in plain(doc):
                    expected.add((i, j))
            elif wanted and len(wanted & plain_shingles(doc)) / len(wanted) >= 0.8:
                expected.add((i, j))
    assert found == expected and len(found) > 40
    clean = decontamination.without_contained_items(a, b)
    assert {r["doc_id"] for r in clean.collect()} == set(range(len(docs))) - {i for i, _ in expected}


def test_no_short_or_repetitive_item_is_missed():
    rng = random.Random(2)
    sentence = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    texts = [sentence(n) for n in (1, 2, 4, 5, 6, 7, 9, 12, 20) for _ in range(100)]
    texts += [" ".join([sentence(n)] * 30) for n in (17, 19) for _ in range(20)]
    items = decontamination.Items(list(range(len(texts))), texts)
    found = items.search(pa.array([f"{sentence(40)} {x} {sentence(300)}" for x in texts]))
    assert {i for i, item, _ in found if i == item} == set(range(len(texts)))


def test_contained_items_of_odd_and_empty_tables(odd_docs, spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.contained_items(odd_docs, none).count() == 0
    assert decontamination.without_contained_items(odd_docs, none).count() == odd_docs.count()


def made_up_quality_rows(n):
    """Good texts of plain words; bad ones hold a stretch of shouting somewhere."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(400)]
    rows = []
    for i in range(n):
        text = rng.choices(words, k=rng.randint(60, 400))
        if i % 4 == 0:
            at = rng.randrange(len(text) - 50)
            text[at : at + 50] = [f"{w.upper()}!!" for w in text[at : at + 50]]
        rows.append((i, " ".join(text), int(i % 4 != 0)))
    return rows


def test_quality_classifier_on_held_out_documents(spark, odd_docs):
    df = spark.createDataFrame(made_up_quality_rows(1500), "doc_id long, text string, quality int")
    network = quality_classifier.fit_quality_classifier(df, df.filter("doc_id % 3 <> 1").select("doc_id", "quality"))
    held = quality_classifier.quality_scores(df, network).filter("doc_id % 3 = 1")
    right = held.agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.97
    scored = quality_classifier.quality_scores(odd_docs, network)
    assert scored.count() == odd_docs.count() and scored.filter("score BETWEEN 0 AND 1").count() == odd_docs.count()


def test_attention_gradients_match_differences():
    features, first = quality_classifier.encode_passages(pa.array([r[1] for r in made_up_quality_rows(6)]))
    label = np.array([0, 1, 1, 1, 0, 1.0])
    network = quality_classifier.AttentionNetwork(features)

    def loss():
        score = network.forward(features, first)["score"]
        return -np.mean(label * np.log(score) + (1 - label) * np.log(1 - score))

    for name, gradient in network.gradients(features, first, label).items():
        value = network.p[name]
        at = tuple(0 for _ in value.shape)
        value[at] += 1e-5
        up = loss()
        value[at] -= 2e-5
        down = loss()
        value[at] += 1e-5
        assert abs((up - down) / 2e-5 - gradient[at]) < 1e-6, name


def made_up_transcripts(n):
    """Chats made up for the test; every fifth turn lacks its marker."""
    rng = random.Random(6)
    styles = [("User: ", "Assistant: "), ("Human: ", "AI: "), ("### User\n", "### Assistant\n"), ("Q: ", "A: ")]
    rows = []
    for i in range(n):
        lines, states, turns = [], [], []
        for t in range(rng.randint(2, 9)):
            role = t % 2
            text = "Why is it so?" if role == 0 else "It is so because of this.\nAnd that is the long reason for it all."
            marker = "" if rng.random() < 0.2 else styles[i % 4][role]
            new = (marker + text).split("\n")
            lines += new
            states += [2 * (role + 1) + (j > 0) for j in range(len(new))]
            turns.append(("user" if role == 0 else "assistant", text))
        rows.append((i, "\n".join(lines), states, [r for r, _ in turns], [x for _, x in turns]))
    return rows


def test_transcript_roles_on_held_out_chats(spark):
    schema = "conv_id long, text string, line_states array<int>, roles array<string>, texts array<string>"
    df = spark.createDataFrame(made_up_transcripts(400), schema)
    model = transcripts.fit_speaker_model(df.filter("conv_id % 4 <> 1 OR conv_id < 200"))
    parsed = transcripts.parse_transcripts(df.filter("conv_id >= 200"), model).collect()
    right = [[t["role"] for t in r["turns"]] == r["roles"] and [t["text"] for t in r["turns"]] == r["texts"] for r in parsed]
    assert np.mean(right) > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, " \n"), (4, "no marker"), (None, "User: hi")], "conv_id long, text string")
    rows = transcripts.parse_transcripts(odd, model).collect()
    assert [len(r["turns"]) for r in rows] == [0, 0, 0, 1, 1]
    assert rows[4]["rendered"] == "<|user|>\nhi<|end|>\n"
