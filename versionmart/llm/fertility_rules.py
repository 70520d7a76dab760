"""Quality rules from how a public tokeniser splits a text.

Ordinary prose of a language gives a steady number of characters for each token,
few bytes outside the vocabulary and a steady spread of tokens; symbols, markup,
shouting and repetition do not.  Each measure is held against a band around the
median of all distinct texts of the same language (or script, where none is given)
and size, as wide as the middle half of these texts is spread.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versionmart.llm.tokens import tokenizer_file
from versionmart.operators.skew import lookup_join

LEAST_WORDS = 50
MOST_REPEATED = 50  # per cent of the words
#: Band half-widths in spreads (the distance between the quartiles).
WIDTH = 3.0
#: The least spread taken for each measure, so that uniform groups keep some room.
LEAST_SPREAD = {"chars_per_token": 0.02, "byte_share": 0.004, "entropy": 0.02}
#: Groups with fewer distinct texts than this use the band of their whole language.
LEAST_TEXTS = 50
_SYMBOLS = re.compile(r"[#*$%&|<>]")
MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_tokens long, "
    "chars_per_token double, byte_share double, entropy double, script string"
)


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> tuple[sentencepiece.SentencePieceProcessor, np.ndarray]:
    pieces = sentencepiece.SentencePieceProcessor(model_file=path)
    return pieces, np.array([pieces.is_byte(i) or pieces.is_unknown(i) for i in range(pieces.get_piece_size())])


@lru_cache(maxsize=65_536)
def _script(letter: str) -> str:
    return unicodedata.name(letter, "NONE").split()[0]


def main_script(text: str) -> str:
    """The script of most of the text's letters, or NONE."""
    scripts = Counter()
    for letter, n in Counter(text).items():
        if letter.isalpha():
            scripts[_script(letter)] += n
    return max(sorted(scripts), key=scripts.get, default="NONE")


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in a 3-word window found at least twice."""
    n = len(words)
    if n < 4:
        return 0
    number = dict(zip(words, range(n)))
    ids = np.fromiter(map(number.__getitem__, words), np.int64, n)
    _, pair = np.unique(ids[:-1] * n + ids[1:], return_inverse=True)
    _, window, times = np.unique(pair[:-1] * n + ids[2:], return_inverse=True, return_counts=True)
    again = times[window] > 1
    inside = np.zeros(n, bool)
    for shift in range(3):
        inside[shift : shift + n - 2] |= again
    return int(inside.sum())


def duplicate_lines(raw: bytes) -> int:
    lines = [x for x in raw.split(b"\n") if x.strip(b" \t\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def measure(text: str | None, path: str) -> tuple:
    """The values of MEASURES for a text; those of the tokeniser are None
    without a token."""
    text = text or ""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    chars = len(b"".join(words).decode("utf-8"))
    base = (len(words), chars, len(_SYMBOLS.findall(text)), duplicate_lines(raw), repeated_words(words))
    pieces, byte = _vocabulary(path)
    ids = np.array(pieces.encode(text, num_threads=1), np.int64)
    if not len(ids):
        return *base, 0, None, None, None, "NONE"
    share = np.bincount(ids)
    share = share[share > 0] / len(ids)
    return (
        *base, len(ids), chars / len(ids), float(byte[ids].mean()),
        float(-(share * np.log2(share)).sum() / np.log2(len(ids) + 1)), main_script(text),
    )


def judge_quality(docs: DataFrame, language: str | None = "lang", tokenizer: str | None = None) -> DataFrame:
    """Measures and verdict of every row of ``docs``: doc_id, MEASURES,
    base_failed (under 50 words, or over half of them in repeated 3-word windows),
    reasons (the measures outside their band) and kept.

    Reads doc_id, text and the column that ``language`` names; where that is None
    or NULL, texts are grouped by their main script.  A NULL text is an empty one,
    which fails the base rules.  Bands are taken from all texts that pass these, each
    text once however many rows hold it, so copies don't narrow them.  Repeated rows
    and ids come back as often as they are there.  An empty table gives an empty result.
    """
    path = tokenizer or tokenizer_file("piece_bpe_32k.model", os.environ.get("TOKENIZER_DIR"))
    columns = [c.split()[0] for c in MEASURES.split(", ")]

    @F.pandas_udf(MEASURES)
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([measure(t, path) for t in texts], columns=columns)

    group = F.col(language).cast("string") if language else F.lit(None).cast("string")
    texts = (
        docs.select("doc_id", group.alias("_lang"), F.xxhash64("text").alias("_text"), measured("text").alias("m"))
        .select("doc_id", "_lang", "_text", "m.*")
        .withColumn("base_failed", F.expr(f"n_words < {LEAST_WORDS} or 100 * n_repeat_words > {MOST_REPEATED} * n_words"))
        .withColumn("_group", F.coalesce("_lang", "script"))
        .withColumn("_size", F.when(F.col("n_tokens") > 0, F.floor(F.log2("n_tokens"))).cast("int"))
        .drop("_lang").checkpoint()
    )
    sound = texts.where("not base_failed and n_tokens > 0").select("_group", "_size", "_text", *LEAST_SPREAD).distinct()

    def bands(name: str) -> list[Column]:
        return [F.percentile_approx(m, [0.25, 0.5, 0.75], 1000).alias(f"{name}_{m}") for m in LEAST_SPREAD]

    fine = sound.groupBy("_group", "_size").agg(F.count("*").alias("_texts"), *bands("f")).where(F.col("_texts") >= LEAST_TEXTS)
    whole = sound.groupBy("_group").agg(*bands("w"))
    judged = lookup_join(lookup_join(texts, fine, ["_group", "_size"], common_rows=1), whole, ["_group"], common_rows=1)

    def outside(m: str) -> Column:
        quarter = F.coalesce(f"f_{m}", f"w_{m}")
        room = WIDTH * F.greatest(quarter[2] - quarter[0], F.lit(LEAST_SPREAD[m]))
        # Bytes outside the vocabulary can only be too many.
        low = F.col(m) < quarter[1] - room if m != "byte_share" else F.lit(False)
        return F.when(low | (F.col(m) > quarter[1] + room), F.lit(m))

    return (
        judged.withColumn("reasons", F.array_compact(F.array(*(outside(m) for m in LEAST_SPREAD))))
        .withColumn("kept", ~F.col("base_failed") & (F.size("reasons") == 0))
        .select("doc_id", *columns, "base_failed", "reasons", "kept")
    )
