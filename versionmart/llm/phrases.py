"""Collocations: phrases whose words go together more than their parts suggest.

Each task indexes the texts it reads, 200,000 words at a time, with the
Burrows-Wheeler transform of the word numbers, once for each direction.  All phrases
with the same words lie in one interval of the sorted texts.  Extending an interval by
the words before or after it gives every longer phrase with its count, down to
the length wanted, and no phrase is looked at that does not occur.  The counts are then
summed over all tasks.

Words and pairs are counted first.  Longer phrases are only followed where every pair in
them may be common, which a bit table of fixed size tells: it can let a rare pair
through, which the summed counts drop again, but never holds a common one back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from versionmart.operators.skew import lookup_join

LONGEST = 4
LEAST_COUNT = 30
#: A phrase goes when a longer one holds this share of its occurrences, in percent.
ABSORBED = 80
TOP = 2_000
UNKNOWN = "und"
#: Words that are indexed together; bounds a task's memory.
SHARD_WORDS = 200_000
#: Bits of the table of common pairs.
TABLE_BITS = 1 << 26
_HASH_SEED = 42
_SALTS = 64
#: A-Z to lower case, and every character that ends a piece to a full stop.
_PIECES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz.........")
COUNTS = "lang string, words int, phrase string, n long"


class _Side:
    """Texts sorted by the ``depth`` words from each place on: the word before each,
    and where the text lies that begins with it."""

    def __init__(self, text: np.ndarray, depth: int):
        rank, done = text, 1
        while done < depth:
            order = np.argsort(rank * (rank.max() + 1) + np.roll(rank, -done), kind="stable")
            pairs = np.stack([rank[order], np.roll(rank, -done)[order]])
            step = np.concatenate([[0], (np.diff(pairs) != 0).any(axis=0)])
            rank = np.empty_like(rank)
            rank[order] = np.cumsum(step)
            done *= 2
        order = np.argsort(rank, kind="stable")
        self.before = text[order - 1]
        self.place = np.empty_like(order)
        self.place[np.argsort(self.before, kind="stable")] = np.arange(len(order))


class PhraseIndex:
    """Phrases of up to ``depth`` words in a text of word numbers, where 0 ends a piece."""

    def __init__(self, text: np.ndarray, depth: int):
        self.left, self.right = _Side(text, depth), _Side(text[::-1], depth)
        self.many = int(text.max()) + 1
        count = np.bincount(text, minlength=self.many)
        first = np.cumsum(count) - count
        word = np.flatnonzero(count[1:]) + 1
        #: Of each phrase: its words, where its interval begins in either order, and its count.
        self.words = (np.array([word]), first[word], first[word], count[word])

    def extend(self, phrases: tuple, leftwards: bool) -> tuple:
        """The phrases with one more word before or after them."""
        words, left, right, count = phrases
        side, near, far = (self.left, left, right) if leftwards else (self.right, right, left)
        parent = np.repeat(np.arange(len(count)), count)
        begin = np.cumsum(count) - count
        at = np.arange(len(parent)) + (near - begin)[parent]
        key = parent * self.many + side.before[at]
        order = np.argsort(key, kind="stable")
        new = np.flatnonzero(np.diff(key[order], prepend=-1))
        size = np.diff(new, append=len(order))
        parent, added, at = parent[order[new]], side.before[at[order[new]]], at[order[new]]
        # The other order sorts an interval by the word added.
        near, far = side.place[at], far[parent] + new - begin[parent]
        words = np.vstack([added, words[:, parent]] if leftwards else [words[:, parent], added])
        found = (words, near, far, size) if leftwards else (words, far, near, size)
        return tuple(x[..., added != 0] for x in found)


def _table_bit(lang: Column, first: Column, second: Column) -> Column:
    """The table's bit for a pair of words.  _likely_pairs takes the same."""
    mixed = F.xxhash64(first).bitwiseXOR(F.shiftrightunsigned(F.xxhash64(second), 1))
    return F.pmod(mixed.bitwiseXOR(F.shiftrightunsigned(F.xxhash64(lang), 2)), F.lit(TABLE_BITS))


def _likely_pairs(table: np.ndarray, lang: str, names: list[bytes], text: np.ndarray) -> np.ndarray:
    """Whether each word and the next may be a common pair."""
    word = np.fromiter((xxhash.xxh64_intdigest(w, _HASH_SEED) for w in names), np.uint64, len(names))
    language = xxhash.xxh64_intdigest(lang.encode(), _HASH_SEED) >> 2
    bit = (word[text[:-1]] ^ (word[text[1:]] >> np.uint64(1)) ^ np.uint64(language)) % np.uint64(TABLE_BITS)
    likely = (table[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
    return np.append(likely & (text[:-1] > 0) & (text[1:] > 0), False)


def _stretches(text: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """The stretches of three words or more in which each is linked to the next, with 0
    around them."""
    both = linked & np.append(linked[1:], False)
    kept = both.copy()
    kept[1:] |= both[:-1]
    kept[2:] |= both[:-2]
    text, linked = text[kept], linked[kept]
    found = np.zeros(1 + len(text) + int((~linked).sum()), np.int64)
    found[1 + np.arange(len(text)) + np.cumsum(~linked) - ~linked] = text
    return found


def count_phrases(docs: DataFrame, common: np.ndarray | None = None) -> DataFrame:
    """Counts of phrases for each language (lang, words, phrase, n), to be summed over
    its rows: all words and pairs, or with the bit table ``common`` those of three to
    LONGEST words.  The phrase of 0 words counts all word occurrences."""
    shared = None if common is None else docs.sparkSession.sparkContext.broadcast(common)

    def index(lang: str, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        parts = b" . ".join([b"", *texts, b""]).replace(b".", b" . ").split()
        coded = pa.array(parts, pa.binary()).dictionary_encode()
        text = coded.indices.to_numpy().astype(np.int64)  # a full stop comes first, so it is 0
        names = coded.dictionary

        def rows(phrases: tuple) -> pa.RecordBatch:
            size = len(phrases[3])
            spelled = pc.binary_join_element_wise(*(names.take(pa.array(w)) for w in phrases[0]), b" ")
            return pa.record_batch({
                "lang": pa.array([lang] * size, pa.string()),
                "words": pa.array(np.full(size, len(phrases[0]), np.int32)),
                "phrase": spelled.cast(pa.string()), "n": phrases[3],
            })

        if shared is not None:
            text = _stretches(text, _likely_pairs(shared.value, lang, names.to_pylist(), text))
        if not text.any():
            return
        found = PhraseIndex(text, 2 if shared is None else LONGEST)
        phrases = found.extend(found.words, leftwards=True)
        if shared is None:
            total = [[lang], np.zeros(1, np.int32), [""], [int(found.words[3].sum())]]
            yield pa.record_batch([pa.array(x) for x in total], ["lang", "words", "phrase", "n"])
            yield rows(found.words)
            yield rows(phrases)
            return
        for size in range(3, LONGEST + 1):
            phrases = found.extend(phrases, leftwards=size % 2 == 0)
            yield rows(phrases)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = {}
        size: dict[str, int] = {}
        for batch in batches:
            # Arrow keeps the memory of earlier batches.
            pa.default_memory_pool().release_unused()
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                line = text.as_py().encode("utf-8", "replace").translate(_PIECES)
                held.setdefault(lang, []).append(line)
                size[lang] = size.get(lang, 0) + line.count(b" ") + 1
                if size[lang] >= SHARD_WORDS:
                    yield from index(lang, held.pop(lang))
                    del size[lang]
        for lang, texts in held.items():
            yield from index(lang, texts)

    texts = docs.where("text is not null").select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    return texts.mapInArrow(count, COUNTS)


def _common_pairs(pairs: DataFrame) -> np.ndarray:
    """A bit table with the bits of all given pairs set."""
    words = F.split("phrase", " ")
    bit = _table_bit(F.col("lang"), words[0], words[1])
    cells = pairs.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")
    ).toPandas()
    table = np.zeros(TABLE_BITS // 64, np.int64)
    table[cells["cell"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.int64)
    return table.view(np.uint64)


def common_phrases(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """Phrases of 1 to LONGEST words that occur ``least`` times or more in a language:
    lang, words, phrase and n.  The row with 0 words counts all word occurrences."""

    def total(counts: DataFrame) -> DataFrame:
        summed = counts.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
        return summed.where((F.col("n") >= least) | (F.col("words") == 0))

    short = total(count_phrases(docs)).checkpoint()
    table = _common_pairs(short.where("words = 2"))
    return short.unionByName(total(count_phrases(docs, table)).checkpoint())


def _part(first: int, words: int) -> Column:
    """``words`` words of the column ``parts`` from number ``first`` (0 is the first) on."""
    return F.array_join(F.slice("parts", first + 1, words), " ")


def find_collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of 2 to LONGEST words for each language: lang, rank, phrase, a
    (its count), l and r (the counts of its two parts), n (all words of the language)
    and score.

    The score is 2,000,000 * a / (l + r), rounded down, at the cut into two parts where
    it is lowest (the first such cut).  Phrases with fewer than ``least`` occurrences are
    left out, and so are those of which a longer phrase with as many holds ABSORBED percent.
    Ties go to the higher count, then to the smaller phrase in byte order.

    Text is lower-cased in A-Z only and no phrase crosses . , ; : ! ? or a line end.  A
    NULL lang is "und"; NULL and empty texts add nothing; repeated rows count each
    time.  Only text and lang are read, and an empty table gives an empty result.
    """
    counts = common_phrases(docs, least)
    phrases = counts.where("words > 1").withColumn("parts", F.split("phrase", " ")).withColumnRenamed("n", "a")
    known = counts.where("words > 0").select("lang", "phrase", "n")

    cuts = F.array(*(
        F.when(F.col("words") > k, F.struct(F.lit(k).alias("k"), _part(0, k).alias("head"), F.expr(
            f"array_join(slice(parts, {k + 1}, greatest(words - {k}, 0)), ' ')"
        ).alias("tail"))) for k in range(1, LONGEST)
    ))
    cut = phrases.select("lang", "phrase", "a", F.inline(F.array_compact(cuts)))
    for part, n in (("head", "l"), ("tail", "r")):
        counted = known.select("lang", F.col("phrase").alias(part), F.col("n").alias(n))
        cut = lookup_join(cut, counted, ["lang", part], "inner")
    # Counts of 64 bits times two million need more than 64.
    score = F.expr("cast(cast(a as decimal(20, 0)) * 2000000 div (l + r) as long)")
    scored = cut.withColumn("score", score).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("best")
    )

    inner = F.array_compact(F.array(*(
        F.when(F.col("words") >= at + size, _part(at, size))
        for size in range(2, LONGEST) for at in range(LONGEST - size + 1)
    )))
    longer = phrases.where("words > 2").select(
        "lang", "a", F.explode(F.array_except(inner, F.array("phrase"))).alias("phrase")
    ).groupBy("lang", "phrase").agg(F.max(F.col("a").cast("decimal(20, 0)")).alias("longer"))
    absorbed = F.col("longer") * 100 >= F.col("a") * F.lit(ABSORBED).cast("decimal(20, 0)")
    alone = scored.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(absorbed, F.lit(False))).select(
        "lang", "phrase", "a", "best.l", "best.r", "best.score"
    )

    # The first of each part come first, so that no task sorts all phrases of a language.
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    salted = alone.withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(_SALTS)))
    for keys in (["lang", "salt"], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*best)).cast("long")
        salted = salted.withColumn("rank", rank).where(F.col("rank") <= top)
    return salted.join(counts.where("words = 0").select("lang", "n"), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
