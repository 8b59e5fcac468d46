"""Licence scan: names of licences, and notices that match a template in full.

Each template is compiled into an automaton over words. Optional regions may be
skipped, replaceable regions take a bounded number of words, and every other
word must match, so a text is accepted only with its mandatory wording intact.
The automaton starts where the template's opening words stand.

Null and empty texts have no words and no labels. Repeated rows get equal
results; extra columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.licenses import NOTICES, PHRASES, TEXTS
from tidewatch.llm.staging import table
from tidewatch.llm.words import plain_words

#: Score of a text that has a licence's whole wording, of one with a notice that
#: grants the licence, and of one that only names it.
FULL, NOTICE, NAMED = 1.0, 0.75, 0.5


@dataclass(frozen=True)
class Automaton:
    """Token automaton. ``steps[s]`` maps a word to the next state, ``free[s]`` is
    the state that any word leads to, and ``skips[s]`` lists states that are
    reached without a word. The last state accepts."""

    opening: bytes
    steps: list[dict[bytes, int]]
    free: list[int | None]
    skips: list[list[int]]

    def _reach(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for s in self.skips[todo.pop()]:
                if s not in states:
                    states.add(s)
                    todo.append(s)
        return states

    def accepts(self, words: list[bytes], start: int) -> bool:
        """Whether the words from ``start`` on begin with the template's wording."""
        states, last = self._reach({0}), len(self.steps) - 1
        while last not in states:
            if not states or start >= len(words):
                return False
            ahead = {self.steps[s].get(words[start]) for s in states} | {self.free[s] for s in states}
            states = self._reach(ahead - {None})
            start += 1
        return True


def compile_template(template: str) -> Automaton:
    """Compile wording with ``[optional]`` and ``{n}`` regions; see ``licenses``."""
    steps, free, skips = [{}], [None], [[]]
    opened: list[int] = []
    opening: list[bytes] = []

    def state() -> int:
        steps.append({})
        free.append(None)
        skips.append([])
        return len(steps) - 1

    for token in re.findall(r"\[|\]|\{\d+\}|[^\[\]{}]+", template):
        if token == "[":
            opened.append(len(steps) - 1)
        elif token == "]":
            skips[opened.pop()].append(len(steps) - 1)
        elif token[0] == "{":
            first, most = len(steps) - 1, int(token[1:-1])
            for s in range(first, first + most):
                free[s] = state()
            for s in range(first, first + most):
                skips[s].append(len(steps) - 1)
        else:
            for word in plain_words(token):
                steps[-1][word] = len(steps)
                state()
                if len(skips) == len(opening) + 2 and not opened:
                    opening.append(word)
    if len(opening) < 2:
        raise ValueError(f"a template must open with two words that are always there: {template[:60]}")
    return Automaton(b" ".join(opening[:3]), steps, free, skips)


def places(joined: bytes, phrase: bytes) -> Iterator[int]:
    """Word numbers at which ``phrase`` stands in words joined by blanks, with a
    blank at either end."""
    at, word, counted = joined.find(b" " + phrase + b" "), 0, 0
    while at >= 0:
        word += joined.count(b" ", counted, at)
        counted = at
        yield word
        at = joined.find(b" " + phrase + b" ", at + 1)


def scan_text(text: str | None, automata: list[tuple[str, float, Automaton]]) -> tuple:
    """(n_words, n_base, first_word, last_word, base_labels, labels, score)"""
    words = plain_words(text)
    joined = b" " + b" ".join(words) + b" "
    starts, named = [], set()
    for phrase, label in PHRASES.items():
        found = list(places(joined, phrase.encode()))
        starts += found
        if found:
            named.add(label)
    matched = [(label, score) for label, score, a in automata if any(a.accepts(words, at) for at in places(joined, a.opening))]
    score = max((score for _, score in matched), default=NAMED if named else 0.0)
    ends = (min(starts), max(starts)) if starts else (None, None)
    return len(words), len(starts), *ends, ",".join(sorted(named)), ",".join(sorted(named.union(label for label, _ in matched))), score


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Per document: its words, the places that name a licence with the first and
    last of them, their labels, those labels with the ones of matched templates,
    and a score."""
    schema = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
    names = [part.split()[0] for part in schema.split(", ")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = ((NOTICE, NOTICES), (FULL, TEXTS))
        automata = [(label, score, compile_template(t)) for score, known in kinds for label, templates in known.items() for t in templates]
        for batch in batches:
            rows = [scan_text(text.as_py(), automata) for text in batch.column("text")]
            found = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *found], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, schema)


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or granted in each document of the folder."""
    return scan_licenses(table(spark, folder, "documents"))
