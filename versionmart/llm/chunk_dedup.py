"""Removal of passages that repeat across documents, by content-defined chunks.

A gear hash rolls over the bytes of a text.  A chunk ends where a word starts
and the hash of the bytes just before it falls under a threshold, so the chunks
of a passage are the same wherever the passage stands: text inserted before it
moves no boundary beyond the next few words.  Windows of consecutive chunks, just
long enough to be no chance phrase, are compared by digest.  A passage goes where
such windows have been seen whole in an earlier document or earlier in the same one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from versionmart.operators.skew import lookup_join

#: Words in a chunk, on average.
CHUNK_WORDS = 5
#: A chunk is cut after so many words anyhow, as in a text that repeats one word.
MOST_WORDS = 64
#: Words that a window of chunks must have to be compared, and removed if repeated.
LEAST_WORDS = 16
#: Texts that a task cleans before it hands them on.
SLICE = 256
PASSAGES = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("passage", pa.string())]))
_GEAR = np.random.default_rng(20240229).integers(0, 1 << 16, 256, dtype=np.uint16)
#: Odd, so it has an inverse modulo 2**64: a window's digest is a difference of sums.
_FACTOR = 0x9E3779B97F4A7C15
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def chunk_starts(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions at which the chunks of a text start, and its words start.

    The hash has 16 bits and each byte moves it by one, so it depends on the
    last 16 bytes alone; it is summed up by doubling instead of byte by byte.
    """
    rolled = _GEAR[data]
    for step in (1, 2, 4, 8):
        earlier = np.zeros_like(rolled)
        earlier[step:] = rolled[:-step]
        rolled = rolled + (earlier << np.uint16(step))
    space = _SPACE[data]
    words = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    inner = words[words > 0]
    cut = rolled[inner - 1] < (1 << 16) // CHUNK_WORDS
    at = np.concatenate(([-1], np.flatnonzero(cut), [len(inner)]))
    for k in np.flatnonzero(np.diff(at) > MOST_WORDS).tolist():
        cut[at[k] + MOST_WORDS : at[k + 1] : MOST_WORDS] = True
    return np.concatenate(([0], inner[cut])), words


def _chunks(text: str) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """A text's bytes and, for each chunk, start, digest and number of words."""
    raw = text.encode("utf-8", "replace")
    starts, words = chunk_starts(np.frombuffer(raw, np.uint8))
    view, digest = memoryview(raw), xxhash.xxh3_64_intdigest
    ends = [*starts[1:].tolist(), len(raw)]
    digests = np.fromiter((digest(view[a:b]) for a, b in zip(starts.tolist(), ends)), np.uint64, len(ends))
    return raw, starts, digests.view(np.int64), np.diff(np.searchsorted(words, [*starts, len(raw)]))


def _windows(digests: np.ndarray, words: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First chunk, end and digest of the windows of at least ``least_words`` words.

    There is the shortest such window from each chunk on and the shortest one up to
    each chunk, so those inside a repeated run cover it from its first chunk to its last.
    """
    n, total = len(digests), np.concatenate(([0], np.cumsum(words)))
    end = np.searchsorted(total, total[:-1] + least_words)
    first = np.searchsorted(total, total[1:] - least_words, "right") - 1
    onward, back = np.flatnonzero(end <= n), np.flatnonzero(first >= 0)
    back = back[end[first[back]] != back + 1]
    start, end = np.concatenate((onward, first[back])), np.concatenate((end[onward], back + 1))
    power, inverse = np.full((2, n), 1, np.uint64)
    power[1:], inverse[1:] = _FACTOR, pow(_FACTOR, -1, 1 << 64)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(digests.view(np.uint64) * np.cumprod(power))))
    return start, end, ((sums[end] - sums[start]) * np.cumprod(inverse)[start]).view(np.int64)


def _digests(docs: DataFrame, least_words: int) -> DataFrame:
    def rows(ids: list[int], found: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch({"doc_id": np.repeat(ids, [len(x) for x in found]), "digest": np.concatenate(found)})

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found, size = [], [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids.append(doc_id)
                found.append(np.unique(_windows(*_chunks(text.as_py())[2:], least_words)[2]))
                size += len(found[-1])
                if size > 100_000:
                    yield rows(ids, found)
                    ids, found, size = [], [], 0
            if ids:
                yield rows(ids, found)

    texts = docs.where("doc_id is not null and text != ''").select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(of, "doc_id long, digest long")


def repeated_runs(text: str, seen: np.ndarray | None, least_words: int = LEAST_WORDS) -> list[tuple[int, int]]:
    """Byte spans of the text to remove: windows of at least ``least_words`` words
    whose digest is in ``seen`` or that stand whole before themselves in the text."""
    if not text:
        return []
    raw, starts, chunks, words = _chunks(text)
    start, end, digests = _windows(chunks, words, least_words)
    order = np.argsort(start, kind="stable")
    start, end, digests = start[order], end[order], digests[order]
    _, first, number = np.unique(digests, return_index=True, return_inverse=True)
    again = end[first][number] <= start
    if seen is not None and len(seen):
        again |= np.isin(digests, seen)
    depth = np.bincount(start[again], minlength=len(chunks) + 1) - np.bincount(end[again], minlength=len(chunks) + 1)
    edge = np.flatnonzero(np.diff(np.concatenate(([False], np.cumsum(depth) > 0)).astype(np.int8)))
    ends = np.append(starts, len(raw))
    return [(int(ends[a]), int(ends[b])) for a, b in edge.reshape(-1, 2)]


def cut_passages(text: str | None, seen: np.ndarray | None, least_words: int = LEAST_WORDS) -> tuple[str | None, list[dict]]:
    """The text without its repeated runs, and these with their byte spans."""
    runs = repeated_runs(text, seen, least_words)
    if not runs:
        return text, []
    raw, at, parts = text.encode("utf-8", "replace"), 0, []
    for a, b in runs:
        parts.append(raw[at:a])
        at = b
    gone = [{"start": a, "end": b, "passage": raw[a:b].decode("utf-8")} for a, b in runs]
    return b"".join([*parts, raw[at:]]).decode("utf-8"), gone


def drop_repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS, removed: str = "removed") -> DataFrame:
    """``docs`` with the repeated passages cut out of ``text``, and a column
    (named by ``removed``) with their byte spans in the old text and the passages' texts.

    A passage stays in the document with the smallest doc_id that holds it.
    Every row stays, even when nothing is left of its text.  A NULL text stays
    NULL and an empty one empty.  Rows that share a doc_id count as one document:
    they don't remove each other's passages.  Rows without doc_id are searched for
    repeats within their own text only.  Columns named like the added one are
    replaced.
    """
    windows = _digests(docs, least_words)
    shared = (
        windows.groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), F.count("*").alias("documents"))
        .where("first_id < last_id").select("digest", "first_id", "documents").checkpoint()
    )
    seen = (
        lookup_join(windows, shared, ["digest"], "inner", count="documents").where("doc_id > first_id")
        .groupBy("doc_id").agg(F.collect_set("digest").alias("_seen"))
    )

    kept = [c for c in docs.columns if c not in (removed, "_seen")]
    place = kept.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, SLICE):
                batch = whole.slice(at, SLICE)
                left, gone = [], []
                for text, known in zip(batch["text"], batch["_seen"]):
                    digests = np.asarray(known.values) if known.is_valid else None
                    rest, spans = cut_passages(text.as_py(), digests, least_words)
                    left.append(rest)
                    gone.append(spans)
                columns = batch.columns[: len(kept)]
                columns[place] = pa.array(left, batch.schema.field("text").type)
                yield pa.record_batch([*columns, pa.array(gone, PASSAGES)], [*kept, removed])

    spans = T.DataType.fromDDL("array<struct<start: long, end: long, passage: string>>")
    schema = T.StructType([*docs.select(*kept).schema, T.StructField(removed, spans)])
    return docs.select(*kept).join(seen, "doc_id", "left").select(*kept, "_seen").mapInArrow(clean, schema)


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` in its own columns, with cleaned texts and their lengths in
    characters in n_chars."""
    cleaned = drop_repeated_passages(docs, removed="_removed")
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)
