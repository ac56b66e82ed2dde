"""SentencePiece encoding and decoding for vocabularies built from merges.

The encoder keeps an agenda of adjacent symbol pairs that form a piece of the
vocabulary and joins the best-scored pair, leftmost first, until none is left.
Pieces never continue past the end of a word, so words are encoded one by one
and remembered. Each newly encoded batch of words is compared with the
sentencepiece library, and the library decodes every text.
"""

from __future__ import annotations

import re
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from covercast.llm.words import text_slices
from covercast.session import ship_package

SPACE = "▁"  # stands for a space in pieces
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
_SEEN_LIMIT = 600_000


class PairAgenda:
    """Encodes words with the pieces and scores of a sentencepiece model."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.id, self.rank, self.bytes = {}, {}, {}
        for i in range(self.library.get_piece_size()):
            piece = self.library.id_to_piece(i)
            if self.library.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
            elif not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_unused(i)):
                self.id[piece], self.rank[piece] = i, -self.library.get_score(i)
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.id):
            raise ValueError("the vocabulary has pieces that span words")
        self.seen: dict[str, bytes] = {}

    def merge(self, word: str) -> list[str]:
        """The pieces of one word."""
        symbols = list(word)
        after = [*range(1, len(symbols)), -1]
        before = [*range(-1, len(symbols) - 1)]
        rank = self.rank.get
        pairs = [a + b for a, b in zip(symbols, symbols[1:], strict=False)]
        agenda = [(r, i, i + 1, both) for i, both in enumerate(pairs) if (r := rank(both)) is not None]
        heapify(agenda)
        while agenda:
            _, left, right, both = heappop(agenda)
            if not symbols[left] or not symbols[right] or symbols[left] + symbols[right] != both:
                continue  # one of the two has been joined with another since
            symbols[left], symbols[right] = both, ""
            following, previous = after[right], before[left]
            after[left] = following
            if following >= 0:
                before[following] = left
                pair = both + symbols[following]
                if (r := rank(pair)) is not None:
                    heappush(agenda, (r, left, following, pair))
            if previous >= 0:
                pair = symbols[previous] + both
                if (r := rank(pair)) is not None:
                    heappush(agenda, (r, previous, left, pair))
        return [x for x in symbols if x]

    def ids(self, word: str) -> list[int]:
        out = []
        for piece in self.merge(word):
            known = self.id.get(piece)
            out += [known] if known is not None else [self.bytes[b] for b in piece.encode()]
        return out

    def learn(self, words: set[str]) -> None:
        """Encode new words, and compare them with the library's encoding."""
        new = [w for w in words if w not in self.seen]
        if len(self.seen) + len(new) > _SEEN_LIMIT:
            self.seen.clear()
            new = list(words)
        ids = [self.ids(w) for w in new]
        # The library puts a space before each input, so a word is encoded after a letter.
        before = len(self.library.encode("x"))
        expected = self.library.encode(["x" + w.replace(SPACE, " ") for w in new], num_threads=1) if new else []
        for word, own, theirs in zip(new, ids, expected, strict=True):
            theirs = theirs[before:]
            if own != theirs:
                raise ValueError(f"{word!r} is encoded as {own}, by the library as {theirs}")
            self.seen[word] = np.array(own, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, begin and end included, as little-endian 32-bit numbers."""
        split = [_WORD.findall(SPACE + x.replace(" ", SPACE)) if x else [] for x in texts]
        self.learn({w for words in split for w in words})
        begin, end = (np.array([i], "<u4").tobytes() for i in (self.library.bos_id(), self.library.eos_id()))
        return [b"".join([begin, *map(self.seen.__getitem__, words), end]) for words in split]

    def decode(self, ids: list[bytes]) -> list[str]:
        return [self.library.decode(np.frombuffer(x, "<u4").tolist()) for x in ids]


_agendas: dict[int, PairAgenda] = {}


def _agenda(model: bytes) -> PairAgenda:
    """One encoder for each model in a worker process, so that tasks share what it remembers."""
    key = hash(model)
    if key not in _agendas:
        _agendas[key] = PairAgenda(model)
    return _agendas[key]


def _run(model_sent):
    def run(batches):
        agenda = _agenda(model_sent.value)
        for batch in text_slices(batches, 1 << 20):
            ids = agenda.encode([x or "" for x in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(agenda.decode(ids), pa.string())],
                ["doc_id", "ids", "decoded"],
            )

    return run


def encode_and_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian 32-bit numbers) and ``decoded`` text of every row.

    Ids include the begin and end tokens. Null texts are encoded as empty ones,
    to these two tokens alone. The model must hold byte pieces for characters
    it doesn't know, and no text normalisation.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(model_file, "rb") as f:
        model = spark.sparkContext.broadcast(f.read())
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_run(model), f"doc_id {kind}, ids binary, decoded string")
