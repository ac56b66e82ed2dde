"""Licence notices in texts, exact and misspelt.

A notice with up to k edits still holds at least one of its k + 1 pieces
unchanged. All pieces of all notices are searched at once; around each piece
found, the regex library's bounded-error matching decides whether the notice
is there and with how many edits.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from covercast.llm.words import LOWER, NOT_ALNUM, find_words, text_slices
from covercast.session import ship_package

#: Short phrases that name a licence; they must stand word for word.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Opening words of common notices, as words without punctuation; they may hold errors.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license version 2 0": "apache",
    "licensed under the gnu general public license": "gpl",
    "licensed under the gnu lesser general public license": "lgpl",
    "redistribution and use in source and binary forms": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by": "cc",
    "licensed under a creative commons attribution": "cc",
    "permission to use copy modify and or distribute this software": "isc",
    "free and unencumbered software released into the public domain": "unlicense",
}
#: One edit is allowed for so many characters of a notice.
CHARS_PER_EDIT = 10
MATCH = "struct<label string, exact boolean, first_word long, last_word long, edits int, score double>"


def _pieces(notice: str) -> list[tuple[str, int]]:
    """The notice cut into one piece more than edits are allowed, with each piece's place."""
    n = len(notice) // CHARS_PER_EDIT + 1
    cuts = [len(notice) * i // n for i in range(n + 1)]
    return [(notice[a:b], a) for a, b in zip(cuts, cuts[1:], strict=False)]


class _Scanner:
    def __init__(self, phrases: dict[str, str], notices: dict[str, str]):
        import ahocorasick
        import regex

        self.phrases = phrases
        self.labels = notices
        owners: dict[str, list[tuple[str, int]]] = {}
        for notice in notices:
            for piece, at in _pieces(notice):
                owners.setdefault(piece, []).append((notice, at))
        self.seeds = ahocorasick.Automaton()
        for piece, of in owners.items():
            self.seeds.add_word(piece, (len(piece), of))
        self.seeds.make_automaton()
        fuzzy = {n: regex.compile(f"(?b)(?:{regex.escape(n)}){{e<={len(n) // CHARS_PER_EDIT}}}") for n in notices}

        @lru_cache(10_000)
        def verify(notice: str, text: str):
            found = fuzzy[notice].search(text)
            return found and (*found.span(), sum(found.fuzzy_counts))

        self.verify = verify

    def scan(self, text: str, starts: np.ndarray) -> list[dict]:
        """Matches in one text of space-joined words that begin at ``starts``."""
        word = lambda place: int(np.searchsorted(starts, place, "right")) - 1
        out = []
        padded = f" {text} "
        for phrase, label in self.phrases.items():
            at = padded.find(f" {phrase} ")
            while at >= 0:
                out.append((label, True, word(at), word(at + len(phrase) - 1), 0, 1.0))
                at = padded.find(f" {phrase} ", at + 1)
        places = {
            (notice, end + 1 - size - at) for end, (size, of) in self.seeds.iter(text) for notice, at in of
        }
        done = dict.fromkeys(self.labels, -1)  # the end of each notice's last match
        for notice, start in sorted(places, key=lambda x: x[1]):
            slack = len(notice) // CHARS_PER_EDIT
            low = max(0, start - slack)
            if start + slack < done[notice]:
                continue
            found = self.verify(notice, text[low : start + len(notice) + slack])
            if found:
                a, b, edits = low + found[0], low + found[1], found[2]
                done[notice] = b
                out.append((self.labels[notice], False, word(a), word(b - 1), edits, 1 - edits / len(notice)))
        names = ("label", "exact", "first_word", "last_word", "edits", "score")
        return [dict(zip(names, x, strict=True)) for x in out]


def _scan(phrases, notices):
    def run(batches):
        scanner = _Scanner(phrases, notices)
        for batch in text_slices(batches):
            words = find_words(batch.column("text"), NOT_ALNUM, LOWER)
            joined, place, size = words.joined()
            joined = joined.tobytes().decode("latin-1")  # one character a byte
            matches = []
            for a, b in zip(words.first[:-1], words.first[1:], strict=True):
                begin = place[a] if b > a else 0
                text = joined[begin : place[b - 1] + size[b - 1]] if b > a else ""
                matches.append(scanner.scan(text, place[a:b] - begin))
            kind = pa.list_(
                pa.struct([("label", pa.string()), ("exact", pa.bool_()), ("first_word", pa.int64()),
                           ("last_word", pa.int64()), ("edits", pa.int32()), ("score", pa.float64())])
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words.counts), pa.array(matches, kind)],
                ["doc_id", "n_words", "matches"],
            )

    return run


def license_matches(
    docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES
) -> DataFrame:
    """``doc_id``, ``n_words`` and ``matches`` of every text.

    Words are runs of ASCII letters and digits and of all other non-ASCII
    characters, A-Z in lower case. A match has its label, whether it is an
    exact phrase, its first and last word (from 0), its edits and a score
    (share of the notice that is unchanged). Null and empty texts have no
    words and no matches.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _scan(phrases, notices), f"doc_id {kind}, n_words long, matches array<{MATCH}>"
    )
