"""Stretches of text that repeat one phrase over and over, as stuck generators write.

A run is a stretch of words that equal the word q places before them, for the
smallest such q, over at least four periods. The words are read once, in
order. Each earlier occurrence of the current word, q words back, is a diagonal
of lag q; while the words go on matching it stays active and its match length
grows, and when they stop, a diagonal that is long enough is a run.

Only diagonals that can become runs are kept, so there are few of them:

- A run has at least five matches in a row, so an earlier occurrence counts
  once the four words before it match as well.
- The word that would complete the shortest run must match too.
- A lag that is a multiple of an active one's, inside the same run, ends with
  it and has the larger period.
"""

from __future__ import annotations

import bisect
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from . import common

WORD = re.compile(common.WORD)
#: A run has at least so many words and so many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Matches in a row that every run has: four for a period of two words, and five for one.
MATCHES = min(max(LEAST_WORDS, LEAST_PERIODS * q) - q for q in range(1, LEAST_WORDS + 1))

SCHEMA = (
    "doc_id long, n_runs long, start long, length long, period long, exponent_milli long, "
    "runs_sha256 string, collapsed_sha256 string, collapsed string"
)


def find_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every run as (start, length, period), by start, then period."""
    n = len(words)
    phrases = list(zip(*(words[k:] for k in range(MATCHES)), strict=False))
    if len(set(phrases)) == len(phrases):
        return []
    runs = []
    active: dict[int, int] = {}  # lag -> place of the first word that matches
    # Phrase -> the word before it -> places of the phrase. A phrase with the
    # same word before it belongs to a diagonal that began earlier.
    seen: dict[tuple, dict[str | None, list[int]]] = {}
    for at, phrase in enumerate(phrases):
        last = at + MATCHES - 1
        for lag in [q for q in active if words[last] != words[last - q]]:
            runs += _run(active.pop(lag), last, lag)
        before = words[at - 1] if at else None
        places = seen.setdefault(phrase, {})
        for other, earlier in places.items():
            if other == before:
                continue
            # The shortest run of lag q needs 3 * q matches: they must fit, and the last must be one.
            for place in earlier[bisect.bisect_left(earlier, at - (n - at) // 3) :]:
                if words[4 * at - 3 * place - 1] == words[3 * at - 2 * place - 1]:
                    lag = at - place
                    if not any(lag % q == 0 and first - q <= place for q, first in active.items()):
                        active[lag] = at
        places.setdefault(before, []).append(at)
    for lag, first in active.items():
        runs += _run(first, n, lag)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _run(first: int, end: int, lag: int) -> list[tuple[int, int, int]]:
    """The run of a diagonal that matched from ``first`` up to ``end``, if it is long enough."""
    length = end - first + lag
    return [(first - lag, length, lag)] if length >= max(LEAST_WORDS, LEAST_PERIODS * lag) else []


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> list[str]:
    """The words without those that a run holds after its first period."""
    kept, at = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[at:start]
        at = max(at, end)
    return kept + words[at:]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of every whole text, and the text without their repetitions.

    Returns per row doc_id, n_runs; start (word number), length, period and
    exponent_milli (1000 times length over period, floored) of the longest run,
    the first and then the shortest-period one of several; runs_sha256 (of every
    run's ``start,length,period`` and a line feed); collapsed, the kept words
    joined by a space, and collapsed_sha256. A text without runs has four nulls.
    A null or empty text has no words. Repeated rows each give a row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[] for _ in range(8)]
            for value in batch.column(1):
                words = WORD.findall(value.as_py() or "")
                runs = find_runs(words)
                longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
                text = " ".join(collapse(words, runs))
                listed = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
                row = (
                    len(runs),
                    *(longest or (None, None, None)),
                    1000 * longest[1] // longest[2] if longest else None,
                    hashlib.sha256(listed.encode()).hexdigest(),
                    hashlib.sha256(text.encode("utf-8", "replace")).hexdigest(),
                    text,
                )
                for column, cell in zip(columns, row, strict=True):
                    column.append(cell)
            types = [pa.int64()] * 5 + [pa.string()] * 3
            names = [field.split()[0] for field in SCHEMA.split(", ")]
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names)

    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(run, SCHEMA)
