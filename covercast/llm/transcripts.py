"""Speaker roles in raw chat transcripts, by a hidden Markov model over lines.

A transcript is plain text in which turns may or may not begin with a marker such as
"User:". Each line's hidden state is the role that speaks and whether the line
begins its turn. What is seen of a line is its marker word, its length, whether
it ends as a question, and whether an empty line precedes it. Viterbi decoding picks the most
likely roles of the whole transcript; turns are then written in one canonical form.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covercast.session import ship_package

ROLES = ("system", "user", "assistant")
#: Words that transcripts put before a turn.
MARKERS = ("system", "instructions", "context", "user", "human", "question", "q", "customer", "me", "prompt",
           "assistant", "ai", "bot", "answer", "a", "agent", "model", "response", "gpt")
_MARKER = re.compile(r"^[\s#*<\[|]*(" + "|".join(MARKERS) + r")[\s*>\]|]*(?::|$|(?<=[>\]|*]))\s*", re.IGNORECASE)
_TAG = re.compile(r"<(\\*)\|")
#: Number of values of each feature: marker (none last), length, question, after an empty line.
SIZES = (len(MARKERS) + 1, 8, 2, 2)
N_STATES = 2 * len(ROLES)  # role and "begins a turn" (even) or "goes on" (odd)
TURNS = "array<struct<role string, text string>>"


def line_features(lines: list[str]) -> np.ndarray:
    out = np.zeros((len(lines), len(SIZES)), np.int64)
    empty = True
    for i, line in enumerate(lines):
        found = _MARKER.match(line)
        marker = MARKERS.index(found[1].lower()) if found else len(MARKERS)
        text = line.strip()
        out[i] = marker, min(len(text).bit_length() // 2, 7), text.endswith("?"), empty
        empty = not text
    return out


@dataclass
class SpeakerModel:
    start: np.ndarray
    move: np.ndarray
    emit: list[np.ndarray]

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> SpeakerModel:
        """From rows (kind, state, value, n); kind 0 is starts, 1 moves, and 2 on features. One is added to each."""
        tables = [np.ones((1, N_STATES)), np.ones((N_STATES, N_STATES)), *(np.ones((N_STATES, n)) for n in SIZES)]
        for kind, state, value, n in counts:
            tables[kind][state, value] += n
        tables[1][:, 1::2] *= np.repeat(np.eye(len(ROLES)), 2, axis=0)  # only a turn's own role goes on
        with np.errstate(divide="ignore"):
            start, move, *emit = (np.log(t / t.sum(axis=1, keepdims=True)) for t in tables)
        return cls(np.where(np.arange(N_STATES) % 2 == 0, start[0], -np.inf), move, emit)

    def decode(self, features: np.ndarray) -> np.ndarray:
        """The most likely states of a transcript's lines (Viterbi); the smaller state wins ties."""
        seen = sum(table[:, features[:, j]] for j, table in enumerate(self.emit)).T
        best, back = self.start + seen[0], np.zeros(seen.shape, np.int64)
        for i in range(1, len(seen)):
            options = best[:, None] + self.move
            back[i] = options.argmax(axis=0)
            best = options.max(axis=0) + seen[i]
        states = np.zeros(len(seen), np.int64)
        states[-1] = best.argmax()
        for i in range(len(seen) - 1, 0, -1):
            states[i - 1] = back[i, states[i]]
        return states


def _count(batches):
    for rows in batches:
        found = []
        for text, labels in zip(rows["text"], rows["line_states"], strict=True):
            if labels is None or len(labels) == 0:
                continue
            states = np.asarray(labels)
            features = line_features((text or "").split("\n"))
            found.append((0, 0, states[0]))
            found += [(1, a, b) for a, b in zip(states[:-1], states[1:], strict=True)]
            found += [(2 + j, s, x) for s, row in zip(states, features, strict=True) for j, x in enumerate(row)]
        counts = pd.DataFrame(found, columns=["kind", "state", "value"]).value_counts().reset_index(name="n")
        yield counts


def fit_speaker_model(transcripts: DataFrame) -> SpeakerModel:
    """Learn from ``text`` and ``line_states``.

    A line's state is twice the index of its role in ``ROLES``, plus one
    unless it begins a turn. Transcripts with null or no states teach nothing. Without
    any others all states are equally likely.
    """
    ship_package(transcripts.sparkSession)
    counts = (
        transcripts.select("text", "line_states")
        .mapInPandas(_count, "kind int, state int, value int, n long")
        .groupBy("kind", "state", "value")
        .agg(F.sum("n").alias("n"))
    )
    return SpeakerModel.from_counts([tuple(r) for r in counts.collect()])  # a few hundred rows by design


def parse_transcript(model: SpeakerModel, text: str | None) -> list[dict[str, str]]:
    """The turns of one transcript, without markers; none if it is null or blank."""
    if not (text or "").strip():
        return []
    lines = text.split("\n")
    turns: list[tuple[str, list[str]]] = []
    for line, state in zip(lines, model.decode(line_features(lines)).tolist(), strict=True):
        if state % 2 == 0:
            turns.append((ROLES[state // 2], []))
            line = _MARKER.sub("", line)
        turns[-1][1].append(line)
    return [{"role": role, "text": "\n".join(part).strip()} for role, part in turns]


def render(turns: list[dict[str, str]]) -> str:
    """Turns in canonical form: a role tag, the text and an end tag for each.

    What looks like a tag in a text gets a backslash after its first character, and one more if it has
    some already. So texts can't forge turns and can be read back."""
    return "".join(f"<|{t['role']}|>\n{_TAG.sub(r'<\\\1|', t['text'])}<|end|>\n" for t in turns)


def parse_transcripts(transcripts: DataFrame, model: SpeakerModel) -> DataFrame:
    """``transcripts`` with ``turns`` (role and text of each) and ``rendered`` in place of ``text``.

    Other columns stay. Null and blank transcripts have no turns and render as
    an empty string.
    """
    ship_package(transcripts.sparkSession)
    kept = [f for f in transcripts.schema if f.name not in ("text", "turns", "rendered")]
    names = [f.name for f in kept]

    def run(batches):
        for rows in batches:
            turns = [parse_transcript(model, x) for x in rows["text"]]
            yield rows[names].assign(turns=turns, rendered=[render(x) for x in turns])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept) + f"turns {TURNS}, rendered string"
    return transcripts.select(*names, "text").mapInPandas(run, schema)
