"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint's bit is the majority of that bit over the hashes of the
document's word shingles, so documents that share most shingles differ in few
bits.  All pairs of fingerprints within a bit distance are found exactly:

* The 64 bits are cut into four parts.  Two fingerprints within ``max_bits``
  differ in at most ``max_bits // 4`` bits in one part at least, and in so
  small a radius vantage points separate well.
* For each part a vantage-point tree splits the part's 65,536 values by their
  distance from chosen points into shards.  A fingerprint lives in one shard
  and is also looked up in every later shard that holds a value within its
  radius, so each pair meets once and the lookups of a fingerprint are bounded
  by the values so near, however many shards there are.
* Each shard goes on splitting by vantage points in memory, down to small
  blocks whose pairs are compared over all 64 bits.

Equal fingerprints are one node, and tasks hand on one link for each node, not
the pairs of a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from versionmart.llm.groups import Links, connected_groups
from versionmart.operators.skew import lookup_join

PARTS = 4
PART_BITS = 16
HASH_SEED = 42
#: Fingerprints that a shard should hold; its lookups come on top.
SHARD_ROWS = 50_000
#: Levels of the tree at least, so that small and large tables are treated alike.
LEAST_LEVELS = 6
#: Fingerprints looked up by one task at most, whatever the shard's size.
TASK_ROWS = 400_000
#: Blocks of so many fingerprints are compared directly.
BLOCK = 64
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def text_fingerprint(text: str | None, shingle: int = 4) -> int:
    """The 64-bit fingerprint, unsigned; 0 for a text without words or NULL."""
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words])
    line = memoryview(b" ".join(words))
    last = min(shingle, len(words)) - 1
    starts = [0, *ends[: len(words) - last - 1].tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(line[a:b], HASH_SEED) for a, b in zip(starts, (ends[last:] - 1).tolist())), np.uint64, len(starts)
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[at : at + 65_536].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, fp) of every row; fp holds the 64 bits as a signed long."""

    @F.arrow_udf("long")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = (text_fingerprint(t.as_py(), shingle) for t in texts)
            yield pa.array(np.fromiter(found, np.uint64, len(texts)).view(np.int64))

    return docs.select("doc_id", of("text").alias("fp"))


def _distance(values: np.ndarray, point: int) -> np.ndarray:
    return np.bitwise_count(values ^ values.dtype.type(point))


def shard_tree(levels: int, seed: int = 7) -> np.ndarray:
    """The shard of every value of a part, by a vantage-point tree over these."""
    home = np.zeros(1 << PART_BITS, np.int32)
    shards = 0
    pick = np.random.default_rng(seed)
    todo = [(np.arange(1 << PART_BITS, dtype=np.uint16), levels)]
    while todo:
        own, left = todo.pop()
        far = _distance(own, int(pick.choice(own)))
        inner = far <= int(np.median(far))
        if left == 0 or inner.all():
            home[own] = shards
            shards += 1
            continue
        todo.append((own[inner], left - 1))
        todo.append((own[~inner], left - 1))
    return home


def shard_lookups(home: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """The shards in which each value of a part is needed: its own and the later ones that
    hold a value within ``radius``.  Returns them in the order of the values, and where
    those of each value begin."""
    values = np.arange(1 << PART_BITS, dtype=np.uint16)
    near = values[np.bitwise_count(values) <= radius]
    shard = np.sort(np.maximum(home[values[:, None] ^ near], home[:, None]), axis=1)
    kept = np.diff(shard, axis=1, prepend=-1) != 0
    return shard[kept], np.concatenate([[0], np.cumsum(kept.sum(axis=1))])


def _search(stored, queries, stored_part, queries_part, radius: int, max_bits: int, fps: np.ndarray, links: Links):
    """Links all pairs of a stored and a looked-up fingerprint within max_bits.

    The arguments are positions in ``fps`` and the values of the shard's part.
    Stored items are split around a vantage point until blocks are small; a
    looked-up item follows only where the triangle inequality allows a match.
    """
    todo = [(stored, queries, stored_part, queries_part)]
    while todo:
        s, q, sp, qp = todo.pop()
        if not len(s) or not len(q):
            continue
        if len(s) > BLOCK:
            far = _distance(sp, int(sp[len(sp) // 2]))
            middle = int(np.median(far))
            inner = far <= middle
            if not inner.all():
                at = _distance(qp, int(sp[len(sp) // 2])).astype(np.int32)
                near, beyond = at <= middle + radius, at > middle - radius
                todo.append((s[inner], q[near], sp[inner], qp[near]))
                todo.append((s[~inner], q[beyond], sp[~inner], qp[beyond]))
                continue
        wide = max(1, 4_000_000 // len(q))
        for a in range(0, len(s), wide):
            part = s[a : a + wide]
            x, y = np.nonzero(np.bitwise_count(fps[part][:, None] ^ fps[q][None, :]) <= max_bits)
            links.add(part[x], q[y])


def fingerprint_links(fps: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints within max_bits, directly
    or through others.  ``fps`` has one long column fp without repeats."""
    radius = max_bits // PARTS
    count = fps.count()
    levels = max(LEAST_LEVELS, math.ceil(math.log2(max(1, count) / SHARD_ROWS)))
    home = shard_tree(levels)
    shards = int(home.max()) + 1
    reach, first = shard_lookups(home, radius)

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fp = batch["fp"].to_numpy(np.int64)
            for part in range(PARTS):
                own = (fp.view(np.uint64) >> np.uint64(PART_BITS * part)).astype(np.uint16)
                times = (first[1:] - first[:-1])[own]
                at = np.repeat(first[own] - np.cumsum(times) + times, times) + np.arange(times.sum())
                yield pd.DataFrame({
                    "shard": (part * shards + reach[at]).astype(np.int32),
                    "fp": np.repeat(fp, times), "own": np.repeat(home[own], times) == reach[at],
                })

    routed = fps.mapInPandas(route, "shard int, fp long, own boolean")
    # A shard that one task should not search alone is searched in slices of its
    # lookups; its own fingerprints go to every slice.
    sizes = {r["shard"]: r["n"] for r in routed.groupBy("shard").agg(F.count("*").alias("n")).collect()}
    slices = np.ones(PARTS * shards, np.int64)
    for k, n in sizes.items():
        slices[k] = -(-n // TASK_ROWS)
    if (slices > 1).any():
        many = F.element_at(F.array(*(F.lit(int(x)) for x in slices)), F.col("shard") + 1)
        routed = routed.withColumn("slice", F.pmod(F.xxhash64("fp"), many).cast("int"))
        routed = routed.where("not own").withColumn("asks", F.lit(True)).unionByName(
            routed.where("own").withColumn("at", F.explode(F.sequence(F.lit(0), (many - 1).cast("int"))))
            .select("shard", "fp", "own", F.col("at").alias("slice"), (F.col("at") == F.col("slice")).alias("asks"))
        )
    else:
        routed = routed.withColumns({"slice": F.lit(0), "asks": F.lit(True)})

    def search(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("fp")
        fp = group["fp"].to_numpy(np.int64)
        part = (fp.view(np.uint64) >> np.uint64(PART_BITS * (key[0] // shards))).astype(np.uint16)
        stored, asks = np.flatnonzero(group["own"]), np.flatnonzero(group["asks"])
        links = Links(len(fp))
        _search(stored, asks, part[stored], part[asks], radius, max_bits, fp.view(np.uint64), links)
        a, b = links.stars()
        return pd.DataFrame({"a": fp[a], "b": fp[b]})

    return routed.groupBy("shard", "slice").applyInPandas(search, "a long, b long")


def simhash_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Groups of near-duplicate documents, one row for each row of ``docs``:
    doc_id, fp (signed long) and component_id, the smallest doc_id that links of
    at most ``max_bits`` differing bits reach.

    Only doc_id and text are read.  A NULL, empty or blank text has fingerprint
    zero and links like any other; a text of fewer words than a shingle is one
    shingle.  Repeated rows stay repeated and share their group.  A row without
    doc_id gets its group's component_id, which is NULL if no row of the group
    has an id.  An empty table gives an empty result.
    """
    marked = fingerprints(docs, shingle).checkpoint()
    nodes = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    groups = connected_groups(fingerprint_links(nodes.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    rooted = nodes.join(groups, "fp", "left").withColumn("root", F.coalesce("root", "fp")).checkpoint()
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return lookup_join(marked, lookup_join(rooted, lowest, ["root"]).select("fp", "component_id"), ["fp"])


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the smallest
    doc_id, once even where its row is repeated.  Rows without doc_id stay, as
    nothing can name them."""
    groups = simhash_groups(docs.where("doc_id is not null"), shingle, max_bits)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    again = Window.partitionBy("doc_id").orderBy("_row_hash")
    kept = (
        docs.join(first, "doc_id", "left_semi").withColumn("_row_hash", F.xxhash64(*docs.columns))
        .withColumn("_row", F.row_number().over(again)).where("_row = 1")
    )
    return kept.select(*docs.columns).unionByName(docs.where("doc_id is null"))
