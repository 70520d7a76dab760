"""Passages that repeat themselves: word sequences with a period, found exactly.

A run of period q is a stretch of words in which each equals the one q places
before, and that no neighbouring word extends.  Looking for one distance at a time
would take a pass for each, so positions to compare are chosen by string
synchronising sets.  At scale t (1, 2, 4 ... words) a position is chosen when the
smallest hash of the t-word windows that begin in the next t + 1 places belongs to
the first or the last of them.  That depends on the 2t words from the position on and
on nothing else, so a run repeats its chosen positions with its period.  Neighbouring
chosen positions with the same 2t words therefore propose their distance, and
comparing hashes of doubling lengths extends the pair to the whole run.

Windows that are themselves highly periodic would all have the smallest hash again and
again.  They lie in runs found at smaller scales and are left out; the smallest
periods are found by comparing neighbours directly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run holds its period at least so many times, and has at least so many words.
LEAST_REPEATS = 4
LEAST_WORDS = 6
#: Periods below this are looked for directly.
_DIRECT = 4
#: Texts are searched together up to so many words; bounds the memory of all but longer texts.
_TOGETHER = 200_000
RUNS = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _mix(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """One hash of two, in order."""
    z = x * np.uint64(0x9E3779B97F4A7C15) + (y ^ (y >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(29))


def _least_of_next(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each value and the ``width`` - 1 after it; width is a power of two."""
    least, done = values.copy(), 1
    while done < width:
        np.minimum(least[:-done], least[done:], out=least[:-done])
        done *= 2
    return least


class _Words:
    """Word numbers with the hashes of all windows of 1, 2, 4 ... words."""

    def __init__(self, words: np.ndarray, longest: int):
        self.hashes = [_mix(words.astype(np.uint64), np.full(len(words), 7, np.uint64))]
        while (width := 1 << len(self.hashes)) <= longest:
            half = self.hashes[-1]
            whole = half.copy()  # windows beyond the end keep a hash of their own place
            whole[: len(half) - width // 2] = _mix(half[: len(half) - width // 2], half[width // 2 :])
            self.hashes.append(whole)

    def same(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        """How many words after the places ``a`` and ``b`` (step 1), or before them
        (step -1), are equal."""
        n = np.zeros(len(a), np.int64)
        last = len(self.hashes[0])
        for level in reversed(range(len(self.hashes))):
            width, values = 1 << level, self.hashes[level]
            # The longest windows can be equal more than once.
            todo = np.arange(len(a))
            while len(todo):
                skip = n[todo] if step > 0 else -n[todo] - width
                x, y = a[todo] + skip, b[todo] + skip
                fits = (np.minimum(x, y) >= 0) & (np.maximum(x, y) + width <= last)
                todo, x, y = todo[fits], x[fits], y[fits]
                todo = todo[values[x] == values[y]]
                n[todo] += width
                if level < len(self.hashes) - 1:
                    break
        return n


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs with LEAST_REPEATS periods or more, as rows (start, length, period).

    ``words`` are word numbers of one or more texts, with a number that occurs once
    between two texts; ``longest`` is the length of the longest text.
    """
    found = []
    for period in range(1, min(_DIRECT, len(words))):
        equal = np.flatnonzero(np.diff(np.concatenate([[0], words[:-period] == words[period:], [0]]).astype(np.int8)))
        start, stop = equal[::2], equal[1::2]
        found.append(np.stack([start, stop - start + period, np.full(len(start), period)], axis=1))
    scale = _DIRECT
    table = _Words(words, max(1, longest // 2)) if longest >= LEAST_REPEATS * scale else None
    while longest >= LEAST_REPEATS * scale:
        known = _exact(found)
        found = [known]
        hashes = table.hashes[scale.bit_length() - 1].copy()
        # Windows inside runs of a period that is at most a quarter of the window.
        dense = known[(known[:, 2] * LEAST_REPEATS <= scale) & (known[:, 1] >= scale)]
        edge = np.zeros(len(words) + 1, np.int64)
        np.add.at(edge, dense[:, 0], 1)
        np.add.at(edge, dense[:, 0] + dense[:, 1] - scale + 1, -1)
        none = np.uint64(2**64 - 1)
        hashes[np.cumsum(edge[:-1]) > 0] = none
        least = _least_of_next(hashes, scale)[:-scale]
        last = hashes[scale:]
        least = np.minimum(least, last)
        chosen = np.flatnonzero((least != none) & ((hashes[:-scale] == least) | (last == least)))
        context = table.hashes[scale.bit_length()][chosen]
        order = np.argsort(context, kind="stable")
        chosen, context = chosen[order], context[order]
        a, b = chosen[:-1], chosen[1:]
        pair = (context[:-1] == context[1:]) & (b - a >= scale) & (b - a < 2 * scale)
        a, b = a[pair], b[pair]
        before = table.same(a, b, -1)
        length = before + table.same(a, b, 1) + b - a
        found.append(np.stack([a - before, length, b - a], axis=1))
        scale *= 2
    return _exact(found)


def _exact(found: list[np.ndarray]) -> np.ndarray:
    """The runs that are long enough, each once and with its smallest period."""
    runs = np.concatenate([np.empty((0, 3), np.int64), *found])
    runs = runs[runs[:, 1] >= LEAST_REPEATS * runs[:, 2]]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    again = np.zeros(len(runs), bool)
    again[1:] = (runs[1:, :2] == runs[:-1, :2]).all(axis=1)
    return runs[~again]


def _search(texts: list[list[bytes]]) -> Iterator[tuple[list[dict], str]]:
    """The runs of each text, given as its words, and the text without repetitions."""
    ends = np.cumsum([len(t) + 1 for t in texts])
    flat = pa.array([w for t in texts for w in (*t, None)], pa.binary())
    words = flat.dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
    words[ends - 1] = -1 - np.arange(len(texts))
    runs = find_runs(words, max(len(t) for t in texts))
    runs = runs[runs[:, 1] >= LEAST_WORDS]
    drop = np.zeros(len(words) + 1, np.int64)
    np.add.at(drop, runs[:, 0] + runs[:, 2], 1)
    np.add.at(drop, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(drop) == 0
    at = np.searchsorted(runs[:, 0], [0, *ends])
    for k, text in enumerate(texts):
        first = int(ends[k]) - len(text) - 1
        own = runs[at[k] : at[k + 1]] - [first, 0, 0]
        left = text if not len(own) else [text[i] for i in np.flatnonzero(kept[first : first + len(text)])]
        spans = [dict(zip(("start", "length", "period"), r)) for r in own.tolist()]
        yield spans, b" ".join(left).decode("utf-8", "replace")


def find_repetition(docs: DataFrame, column: str = "repetition") -> DataFrame:
    """``docs`` with a new ``column``: runs (start and length in words, period), by
    start and then period, and collapsed, the words joined by single spaces where each
    run keeps its first period only.

    Words are what ASCII white space separates.  Only the text is read.  NULL, empty
    and blank texts have no run and an empty collapsed text; repeated rows and other
    columns pass through, and an empty table stays empty.
    """

    @F.pandas_udf(RUNS)
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows: list[tuple[list[dict], str]] = []
            held: list[list[bytes]] = []
            size = 0
            for text in texts:
                held.append((text or "").encode("utf-8", "replace").split())
                size += len(held[-1])
                if size >= _TOGETHER:
                    rows.extend(_search(held))
                    held, size = [], 0
            if held:
                rows.extend(_search(held))
            yield pd.DataFrame(rows, columns=["runs", "collapsed"])

    return docs.withColumn(column, of("text"))
