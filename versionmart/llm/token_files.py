"""Token ids on disk, as canonical Huffman codes of limited length.

A token store is a folder with two Parquet tables:

* ``codebook``: token, bits.  The code lengths, from the counts of all ids;
  the codes follow from them (canonical order: by length, then by token).
* ``blocks``: part, first (ids before the block in its part), doc_ids,
  doc_tokens, marks and payload.  A block is a row that decodes by itself: whole
  documents in ascending doc_id order, their codes one after the other, and the
  bit offset of every 128th code, so that many places decode at once.

Parts and blocks are in ascending doc_id order too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versionmart.llm.tokens import encoder, tokenizer_file

END_ID = 2
MOST_BITS = 18
#: Ids between two marks, and in a block before the next document starts another.
STEP = 128
BLOCK = 262_144
BLOCKS = "part int, first long, doc_ids array<long>, doc_tokens array<long>, marks array<long>, payload binary"


def code_lengths(counts: np.ndarray, most: int = MOST_BITS) -> np.ndarray:
    """Bits of each symbol in the best prefix code without a code over ``most``
    bits, by package-merge; 0 for symbols that do not occur."""
    used = np.flatnonzero(counts)
    bits = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        bits[used] = 1
        return bits
    most = max(most, int(np.ceil(np.log2(len(used)))))
    used = used[np.argsort(counts[used], kind="stable")]
    weight, level, single = counts[used].astype(np.int64), np.empty(0, np.int64), []
    for _ in range(most):
        both = np.concatenate([weight, level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)])
        order = np.argsort(both, kind="stable")
        single.append(order < len(used))
        level = both[order]
    taken = 2 * len(used) - 2
    for flags in reversed(single):
        leaves = int(flags[:taken].sum())
        bits[used[:leaves]] += 1
        taken = 2 * (taken - leaves)
    return bits


class Codebook:
    """Canonical codes for the given code lengths."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits.astype(np.uint64)
        used = np.flatnonzero(bits)
        used = used[np.argsort(bits[used], kind="stable")]
        self.widest = int(bits.max()) if len(used) else 1
        span = (1 << (self.widest - bits[used])).astype(np.int64)
        self.codes = np.zeros(len(bits), np.uint64)
        self.codes[used] = (np.cumsum(span) - span) >> (self.widest - bits[used])
        self.table = np.zeros(1 << self.widest, np.uint32)
        self.table[: span.sum()] = np.repeat(used, span)

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, bytes]:
        """The marks and the payload of a block."""
        bits = self.bits[ids]
        end = np.cumsum(bits)
        start = end - bits
        code = self.codes[ids] << (np.uint64(64) - bits - (start & np.uint64(31)))
        word = (start >> np.uint64(5)).astype(np.int64)
        size = (int(end[-1]) + 31) // 32 + 2
        # No two codes share a bit, so their sum in each word is exact in a double.
        words = np.bincount(word, (code >> np.uint64(32)).astype(np.float64), size)
        words += np.bincount(word + 1, (code & np.uint64(0xFFFFFFFF)).astype(np.float64), size)
        return start[::STEP].astype(np.int64), words.astype(">u4").tobytes()

    def decode(self, marks: np.ndarray, payload: bytes, count: int) -> np.ndarray:
        """All ``count`` ids of a block, one from every mark at a time."""
        words = np.frombuffer(payload, ">u4").astype(np.uint64)
        at = np.asarray(marks).astype(np.uint64)
        ids = np.zeros((len(at), STEP), np.uint32)
        shift, mask, last = np.uint64(64 - self.widest), np.uint64((1 << self.widest) - 1), np.uint64(len(words) - 2)
        for k in range(STEP):
            word = np.minimum(at >> np.uint64(5), last)  # the last mark may run past its end
            window = (words[word] << np.uint64(32)) | words[word + np.uint64(1)]
            ids[:, k] = self.table[(window >> (shift - (at & np.uint64(31)))) & mask]
            at = at + self.bits[ids[:, k]]
        return ids.reshape(-1)[:count]


def _pack(ids: bytes) -> bytes:
    """Ids by byte rank, compressed: the upper bytes take next to no room."""
    return zstandard.compress(np.frombuffer(ids, np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    data = np.frombuffer(zstandard.decompress(packed), np.uint8)
    return np.ascontiguousarray(data.reshape(4, -1).T).view("<u4").ravel()


def encode_texts(docs: DataFrame, path: str, end_id: int) -> DataFrame:
    """Every text's packed ids and end id, checkpointed, so that each is encoded once."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            packed = [_pack(ids + end) for ids in encoder(path).encode_all(batch["text"])]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "text_hash": batch["text_hash"], "packed": packed})

    texts = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    return texts.mapInPandas(encode, "doc_id long, text_hash long, packed binary").checkpoint()


def count_tokens(encoded: DataFrame) -> DataFrame:
    """How often each id occurs over all documents, end ids included."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(0, np.int64)
        for batch in batches:
            for at in range(0, len(batch), 256):
                ids = np.concatenate([_unpack(x) for x in batch["packed"].iloc[at : at + 256]])
                found = np.bincount(ids, minlength=len(sums))
                found[: len(sums)] += sums
                sums = found
        if len(sums):
            yield pd.DataFrame({"token": np.flatnonzero(sums), "n": sums[np.flatnonzero(sums)]})

    return encoded.select("packed").mapInPandas(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def write_tokens(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Writes every text's ids and ``end_id`` to a new token store in ``folder``.

    Rows come in ascending order of doc_id, those without one first, and repeated
    ids in the order of their texts' hashes.  A NULL or empty text is the end id
    alone.  An empty table gives an empty store.
    """
    path = tokenizer or tokenizer_file("byte_bpe_50k.json")
    encoded = encode_texts(docs, path, end_id)
    counts = count_tokens(encoded).toPandas()  # a row for each id of the vocabulary at most
    numbers = np.zeros(int(counts["token"].max()) + 1 if len(counts) else 1, np.int64)
    numbers[counts["token"].to_numpy(np.int64)] = counts["n"]
    bits = code_lengths(numbers)
    used = np.flatnonzero(bits)
    book = pd.DataFrame({"token": used, "bits": bits[used]}).astype("int64")
    docs.sparkSession.createDataFrame(book, "token long, bits long").coalesce(1).write.parquet(f"{folder}/codebook")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes, part = Codebook(bits), TaskContext.get().partitionId()
        first, doc_ids, held, size = 0, [], [], 0

        def block() -> pd.DataFrame:
            marks, payload = codes.encode(np.concatenate(held))
            return pd.DataFrame({
                "part": [part], "first": [first], "doc_ids": [list(doc_ids)],
                "doc_tokens": [[len(x) for x in held]], "marks": [marks], "payload": [payload],
            })

        for batch in batches:
            for doc_id, packed in zip(batch["doc_id"].astype("Int64"), batch["packed"]):
                doc_ids.append(None if doc_id is pd.NA else int(doc_id))
                held.append(_unpack(packed))
                size += len(held[-1])
                if size >= BLOCK:
                    yield block()
                    first += size
                    doc_ids, held, size = [], [], 0
        if held:
            yield block()

    (
        encoded.repartitionByRange("doc_id", "text_hash").sortWithinPartitions("doc_id", "text_hash")
        .select("doc_id", "packed")
        .mapInPandas(write, BLOCKS).write.parquet(f"{folder}/blocks")
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a token store: doc_id, start (ids of all documents before
    it), n_tokens and ids (little-endian unsigned 32-bit)."""
    book = spark.read.parquet(f"{folder}/codebook").toPandas()
    bits = np.zeros(int(book["token"].max()) + 1 if len(book) else 1, np.int64)
    bits[book["token"].to_numpy(np.int64)] = book["bits"]
    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")
    sizes = blocks.select("part", F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    before, starts = 0, {}
    for part, n in sorted((r["part"], r["n"]) for r in sizes.groupBy("part").agg(F.sum("n").alias("n")).collect()):
        starts[part] = before
        before += n

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = Codebook(bits)
        for batch in batches:
            for row in batch.itertuples():
                tokens = np.asarray(row.doc_tokens, np.int64)
                ids = codes.decode(row.marks, row.payload, int(tokens.sum())).astype("<u4").tobytes()
                end = np.cumsum(tokens)
                yield pd.DataFrame({
                    "doc_id": pd.array([None if x is None or x != x else int(x) for x in row.doc_ids], "Int64"),
                    "start": starts[row.part] + row.first + end - tokens, "n_tokens": tokens,
                    "ids": [ids[4 * a : 4 * b] for a, b in zip((end - tokens).tolist(), end.tolist())],
                })

    return blocks.mapInPandas(read, "doc_id long, start long, n_tokens long, ids binary")
