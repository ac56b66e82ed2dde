"""Small documents made up for the tests, odd ones among them."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    vocabulary = ["the", "of", "and"] * 6 + ["".join(rng.choices("abcdeéß", k=rng.randint(2, 8))) for _ in range(300)]
    sentence = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage = sentence(45)
    texts = [sentence(rng.randint(1, 150)) for _ in range(60)]
    texts += [f"{sentence(30)}\n{passage} {sentence(9)}" for _ in range(12)]
    texts += [texts[0], texts[0], texts[1], passage, f"{passage} {passage}", "The Same line.\n" * 30]
    texts += [None, "", " ", "\n\t ", "one", "Two Words", "a" * 3000, "x " * 2500, " lead and trail \r\n", "▁ <|endoftext|> \x00   漢字 🙂"]
    texts += [texts[2] + " end", texts[3].upper(), "\n".join([sentence(6)] * 9)]
    return texts


@pytest.fixture(scope="session")
def texts():
    return made_up_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, x, ["en", "fr", None][i % 3], f"src{i % 2}", len(x or "")) for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def odd_docs(spark, docs):
    """Null ids, repeated rows, and other columns with names that operators use inside."""
    extra = spark.createDataFrame([(None, "null id", "en", "s", 7), (None, None, None, None, None)], SCHEMA)
    return docs.union(docs.limit(7)).union(extra).selectExpr(
        "*", "1 AS n_words", "'x' AS word", "2 AS block", "'y' AS bits", "3 AS score", "4 AS n_removed", "5 AS row"
    )
