"""Packs tokenised documents into training sequences of a fixed length.

Full windows are cut from long documents first.  The remainders are dealt into
near-equal windows by multiway number differencing (Karmarkar and Karp): each
partial partition is a row of window sums, and the two most unbalanced ones
merge with opposing imbalances, largest sum onto smallest, until one is left.
The number of windows is the least that holds the tokens, and rises whenever
their sum exceeds the capacity.  What still sticks out of a window by a few
tokens is cut off and laid into windows with room.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versionmart.llm.tokens import MOST_WORDS, encoder, tokenizer_file

WINDOW = 2048
END_ID = 1
#: Remainders that are balanced against each other; bounds the task's memory.
GROUP = 2048
PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
    "sequence_length long"
)


def balance(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window (0..windows-1) of each size, so that the sums are near-equal."""
    items = len(sizes)
    if windows <= 1 or not items:
        return np.zeros(items, np.int64)
    joined = np.arange(items)  # an item's window-mate with a smaller index, up to itself
    heap = []
    for i, size in enumerate(sizes.tolist()):
        # Sums in falling order with the smallest taken off, and an item of each window.
        heap.append((-size, i, np.array([size]), np.array([i])))
    heapq.heapify(heap)
    for _ in range(items - 1):
        _, i, sums, held = heapq.heappop(heap)
        _, j, others, held_too = heapq.heappop(heap)
        # Windows without an item in either row are left out: they are zeros.
        both = len(sums) + len(others)
        width = min(windows, both)
        total, item = np.zeros(width, np.int64), np.full(width, -1)
        total[: len(sums)], item[: len(held)] = sums, held
        back = slice(width - len(others), width)
        total[back] += others[::-1]
        mates = held_too[::-1]
        clash = (item[back] >= 0) & (mates >= 0)
        joined[mates[clash]] = item[back][clash]
        item[back] = np.where(clash, item[back], np.maximum(item[back], mates))
        order = np.argsort(-total, kind="stable")
        total, item = total[order], item[order]
        if width == windows:
            total = total - total[-1]
        heapq.heappush(heap, (-int(total[0] - (total[-1] if width == windows else 0)), min(i, j), total, item))
    while not np.array_equal(joined, further := joined[joined]):
        joined = further
    return np.unique(joined, return_inverse=True)[1]


def fill_windows(sizes: np.ndarray, capacity: int) -> list[list[tuple[int, int, int]]]:
    """Windows of pieces (item, start, length) that hold all of every size."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    slot = balance(sizes, windows)
    filled: list[list[tuple[int, int, int]]] = [[] for _ in range(windows)]
    room = np.full(windows, capacity)
    over = []
    for item in np.argsort(-sizes, kind="stable").tolist():
        k, size = slot[item], int(sizes[item])
        fits = min(size, int(room[k]))
        if fits:
            filled[k].append((item, 0, fits))
            room[k] -= fits
        if fits < size:
            over.append((item, fits, size - fits))
    k = 0
    for item, start, length in over:
        while length:
            while not room[k]:
                k += 1
            fits = min(length, int(room[k]))
            filled[k].append((item, start, fits))
            room[k] -= fits
            start, length = start + fits, length - fits
    return filled


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, end_id: int = END_ID, window: int = WINDOW, group: int = GROUP,
    known_words: int = MOST_WORDS,
) -> DataFrame:
    """Pieces of token ids, each with its place in a sequence of ``window`` tokens
    at most: doc_id, start (in the document), length, ids (little-endian unsigned
    32-bit), doc_tokens, sequence_id, offset and sequence_length.

    Every row of ``docs`` is encoded whole and gets ``end_id`` at its end, so a
    NULL or empty text is that one token.  Rows with a repeated or NULL doc_id are
    documents of their own.  Each worker keeps the ids of ``known_words`` words; fewer need
    less memory and more time.  Tasks pack what they read, without a shuffle; the
    sequence_id holds the task's partition in its upper half.
    """
    path = tokenizer or tokenizer_file("word_bpe_49k.json")
    end = end_id.to_bytes(4, "little")
    names = [c.split()[0] for c in PIECES.split(", ")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all = encoder(path, known_words).encode_all
        sequence = TaskContext.get().partitionId() << 32
        rows: list[tuple] = []
        rest: list[tuple] = []

        def close_group() -> None:
            nonlocal sequence
            for pieces in fill_windows(np.array([len(r[2]) // 4 for r in rest]), window) if rest else []:
                full, offset = sum(p[2] for p in pieces), 0
                for item, at, length in pieces:
                    doc_id, start, ids, tokens = rest[item]
                    rows.append((doc_id, start + at, length, ids[4 * at : 4 * (at + length)], tokens, sequence, offset, full))
                    offset += length
                sequence += 1
            rest.clear()

        def table() -> pa.RecordBatch:
            kinds = [pa.binary() if c == "ids" else pa.int64() for c in names]
            made = pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names)
            rows.clear()
            return made

        for batch in batches:
            # Arrow keeps the memory of earlier batches, and of the worker's earlier tasks.
            pa.default_memory_pool().release_unused()
            encoded = encode_all(text.as_py() for text in batch["text"])
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
                ids += end
                tokens = len(ids) // 4
                full = tokens - tokens % window
                for at in range(0, full, window):
                    rows.append((doc_id, at, window, ids[4 * at : 4 * (at + window)], tokens, sequence, 0, window))
                    sequence += 1
                if full < tokens:
                    rest.append((doc_id, full, ids[4 * full :], tokens))
                if len(rest) == group:
                    close_group()
                if len(rows) >= 1024:
                    yield table()
        close_group()
        if rows:
            yield table()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)
