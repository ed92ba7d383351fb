"""Chat transcripts as plain text: who speaks in which line, and the turns in one form."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
#: Names that open a turn of each role, before a colon, bracket or the like.
SPEAKERS = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "me", "q", "question", "prompt", "customer"),
    "assistant": ("assistant", "ai", "bot", "a", "answer", "agent", "model", "response"),
}
#: Labelled transcripts to learn from, about.
SAMPLE = 2000
MARKER = re.compile(
    r"\s*(?P<open>[#*<\[|]*)\s*(?P<name>" + "|".join(sorted(sum(SPEAKERS.values(), ()), key=len, reverse=True)) + r")\s*(?P<close>[*>\]|]*\s*[:>]?[*]*)(?:\s+|$)",
    re.IGNORECASE,
)
#: What is told of a line, and in how many values: its speaker marker, the line before, its length, its end, its start.
FEATURES = (len(ROLES) + 1, 3, 5, 4, 4)


def marker(line: str) -> tuple[int, int]:
    """The role that a line's speaker marker names, and where the marker ends; 0 and 0 without one."""
    found = MARKER.match(line)
    if not found or not (found["close"].strip() or found["open"]):
        return 0, 0
    name = found["name"].lower()
    return next(k for k, role in enumerate(ROLES, 1) if name in SPEAKERS[role]), found.end()


def observe(lines: list[str]) -> np.ndarray:
    """The features of each line, a row each."""
    seen, before = [], 1
    for line in lines:
        role, end = marker(line)
        said = line[end:].strip()
        last, first = said[-1:], said[:1]
        seen.append((
            role,
            before,
            min(len(said).bit_length() // 2, 4),
            0 if not last else 1 if last == "?" else 2 if last in ".!:" else 3,
            0 if not first else 1 if first.isupper() else 2 if first.isalpha() else 3,
        ))
        before = 0 if said else 2
    return np.array(seen, np.int64).reshape(-1, len(FEATURES))


class Speakers:
    """A hidden Markov model; each role has a state for a turn's first line and one for the others."""

    def __init__(self) -> None:
        states = 2 * len(ROLES)
        self.start, self.steps = np.ones(states), np.ones((states, states))
        self.seen = [np.ones((states, n)) for n in FEATURES]

    def add(self, lines: list[str], states: list[int]) -> None:
        """Count the lines of a transcript whose states are known."""
        features = observe(lines)
        if len(lines):
            self.start[states[0]] += 1
            np.add.at(self.steps, (states[:-1], states[1:]), 1)
            for k, counts in enumerate(self.seen):
                np.add.at(counts, (states, features[:, k]), 1)

    def states(self, lines: list[str]) -> np.ndarray:
        """The likeliest states of a transcript's lines, by Viterbi."""
        features = observe(lines)
        scores = sum(np.log(x / x.sum(1, keepdims=True))[:, features[:, k]].T for k, x in enumerate(self.seen))
        steps = np.log(self.steps / self.steps.sum(1, keepdims=True))
        start = np.log(self.start / self.start.sum())
        start[1::2] = -np.inf  # a transcript opens with a turn's first line
        best, back = start + scores[0], np.zeros(scores.shape, np.int64)
        for k in range(1, len(scores)):
            ways = best[:, None] + steps
            back[k] = ways.argmax(0)
            best = ways[back[k], np.arange(len(best))] + scores[k]
        path = np.zeros(len(scores), np.int64)
        path[-1] = best.argmax()
        for k in range(len(scores) - 1, 0, -1):
            path[k - 1] = back[k, path[k]]
        return path


def learn_speakers(labelled: DataFrame, transcripts: int = SAMPLE) -> Speakers:
    """Fit the model to about ``transcripts`` rows, chosen by hash, of ``lines``: each with ``line``, ``role`` and ``opens``."""
    count = labelled.count()
    rows = labelled.where(F.pmod(F.xxhash64("lines"), F.lit(max(1, count // transcripts))) == 0).select("lines").limit(4 * transcripts).collect()
    model = Speakers()
    for row in rows:
        known = [x for x in row["lines"] or () if x["role"] in ROLES]
        model.add([x["line"] or "" for x in known], [2 * ROLES.index(x["role"]) + (not x["opens"]) for x in known])
    return model


def parse_transcripts(spark: SparkSession, transcripts: DataFrame, model: Speakers, id_column: str = "conv_id", text: str = "text") -> DataFrame:
    """Split transcripts into turns, with or without speaker markers, and render them in one form.

    Returns a row per input row: the id, ``turns`` (role and text without its
    marker) and ``chat``: every turn after a line ``<|role|>``.  A null or blank
    text has no turns and an empty chat.
    """
    sent = spark.sparkContext.broadcast((model.start, model.steps, model.seen))
    kind = transcripts.schema[id_column].dataType.simpleString()

    def turns(text: str | None, of: Speakers) -> list[dict[str, str]]:
        lines = (text or "").split("\n")
        if not any(x.strip() for x in lines):
            return []
        found: list[tuple[str, list[str]]] = []
        for line, state in zip(lines, of.states(lines).tolist(), strict=True):
            if state % 2 == 0 or not found:
                found.append((ROLES[state // 2], [line[marker(line)[1] :]]))
            else:
                found[-1][1].append(line)
        return [{"role": role, "text": "\n".join(said).strip()} for role, said in found]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        of = Speakers()
        of.start, of.steps, of.seen = sent.value
        for rows in batches:
            found = [turns(x, of) for x in rows["text"]]
            chat = ["\n".join(f"<|{x['role']}|>\n{x['text']}" for x in one) for one in found]
            yield pd.DataFrame({"id": rows["id"], "turns": pd.Series(found, index=rows.index, dtype=object), "chat": chat})

    picked = transcripts.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    return picked.mapInPandas(run, f"id {kind}, turns array<struct<role: string, text: string>>, chat string").withColumnRenamed("id", id_column)
