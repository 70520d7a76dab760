"""Language identification that allows for documents in several languages.

Letter trigrams of labelled documents give each language a distribution.  A
document is taken as a mixture of these: expectation-maximisation estimates the
share of each language, and the set of languages is the one with the best
penalised likelihood, so a second language must explain the text clearly better
than its extra parameter costs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Trigrams are counted in so many hashed cells; this bounds the model's size.
CELLS = 1 << 16
UNKNOWN = "und"
#: Neighbouring trigrams share letters, so a text counts as a third as many draws.
OVERLAP = 3
STEPS = 20
#: A language with a smaller part of a text is not looked for.
LEAST_SHARE = 0.05
#: Of a text in a known language, at least this share of the trigrams is explained by it
#: rather than by chance, which makes all cells equally likely.
LEAST_KNOWN = 0.85
#: Trigrams taken as explained beforehand, so that a rare word alone speaks against no short text.
TRUSTED = 10
_OTHER = re.compile(r"[\W\d_]+")


@dataclass
class LanguageModel:
    languages: list[str]
    cells: np.ndarray  # (languages, CELLS): probability of a trigram cell
    logs: np.ndarray


def trigram_cells(text: str | None) -> np.ndarray:
    """The cell of every trigram of the text's letters in lower case, words
    apart by one space; nothing for a text without letters."""
    line = _OTHER.sub(" ", (text or "").lower()).strip()
    # Signs such as fractions and raised digits count as word characters too.
    if not any(map(str.isalpha, line)):
        return np.empty(0, np.int64)
    x = np.frombuffer(f" {line} ".encode("utf-32-le", "replace"), np.uint32)
    mixed = x[:-2] * np.uint32(0x9E3779B1) + x[1:-1] * np.uint32(0x85EBCA77) + x[2:] * np.uint32(0xC2B2AE3D)
    return ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x27D4EB2F) >> np.uint32(16)).astype(np.int64)


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Learns from all rows of ``docs`` with a text and a lang.  Each task sums
    its own counts, so what is shuffled is at most a row for each task, language
    and cell, and the model has a fixed size for each language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                if lang not in sums:
                    sums[lang] = np.zeros(CELLS, np.int64)
                sums[lang] += np.bincount(trigram_cells(text.as_py()), minlength=CELLS)
        for lang, n in sums.items():
            cell = np.flatnonzero(n)
            yield pa.record_batch({"lang": [lang] * len(cell), "cell": cell, "n": n[cell]})

    rows = (
        docs.where("lang is not null and text is not null").select("lang", "text")
        .mapInArrow(count, "lang string, cell long, n long")
        .groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = sorted(rows["lang"].unique())
    cells = np.full((CELLS, len(languages)), 0.5)
    at = {lang: k for k, lang in enumerate(languages)}
    np.add.at(cells, (rows["cell"].to_numpy(np.int64), rows["lang"].map(at).to_numpy(np.int64)), rows["n"])
    cells = np.ascontiguousarray((cells / cells.sum(axis=0)).T)
    return LanguageModel(languages, cells.astype(np.float32), np.log(cells).astype(np.float32))


def mixture(model: LanguageModel, cells: np.ndarray) -> tuple[np.ndarray, float]:
    """Language shares of a text, given as its trigram cells, and the probability
    that the chosen set explains it better than any other language.

    The likelihood is concave in the shares.  So if giving LEAST_SHARE of the text
    to another language gains too little, no larger share can pay for it either,
    and the text has one language.  Otherwise languages are added one at a time, each the
    one that gains most over the mixture so far, while the penalised likelihood rises.
    """
    p = model.cells[:, cells]
    single = model.logs[:, cells].sum(axis=1, dtype=np.float64)
    main = int(single.argmax())
    best, reached = np.eye(len(single))[main], single[main]
    cost = OVERLAP * np.log(max(len(cells), 2))
    gain = np.log(p * (LEAST_SHARE / p[main]) + np.float32(1 - LEAST_SHARE)).sum(axis=1, dtype=np.float64)
    if gain.max() * 0.5 / LEAST_SHARE > cost:
        found, n = np.unique(cells, return_counts=True)
        p = model.cells[:, found].astype(np.float64)
        chosen, mixed, score = [main], p[main], reached
        while len(chosen) < len(single):
            gain = np.log(p * (LEAST_SHARE / mixed) + (1 - LEAST_SHARE)) @ n
            gain[chosen] = -np.inf
            chosen.append(int(gain.argmax()))
            shares = np.full(len(chosen), 1 / len(chosen))
            for _ in range(STEPS):
                parts = shares[:, None] * p[chosen]
                shares = (parts * (n / parts.sum(axis=0))).sum(axis=1) / len(cells)
            mixed = shares @ p[chosen]
            likely = float((np.log(mixed) * n).sum())
            if likely - (len(chosen) - 1) * cost <= score:
                break
            best, reached, score = np.zeros(len(single)), likely, likely - (len(chosen) - 1) * cost
            best[chosen] = shares
    rival = single[best == 0].max(initial=-np.inf)
    return best, float(1 / (1 + np.exp(np.clip((rival - reached) / OVERLAP, -700, 700))))


def explained(model: LanguageModel, cells: np.ndarray, shares: np.ndarray, least: float) -> bool:
    """Whether languages in these shares explain at least ``least`` of the trigrams, and
    chance the others.  The likelihood is concave in that part, so its slope at
    ``least`` tells."""
    chosen = np.flatnonzero(shares)
    odds = CELLS * (shares[chosen] @ model.cells[np.ix_(chosen, cells)])
    return bool(((odds - 1) / (least * odds + 1 - least)).sum() + TRUSTED / least >= 0)


def _identify(
    model: LanguageModel, text: str | None, least_known: float
) -> tuple[str, float, list[tuple[str, float]] | None]:
    cells = trigram_cells(text)
    if not len(cells) or not model.languages:
        return UNKNOWN, 0.0, None
    shares, sure = mixture(model, cells)
    if least_known > 0 and not explained(model, cells, shares, least_known):
        return UNKNOWN, 0.0, None
    main = int(shares.argmax())
    mixed = [(model.languages[k], float(shares[k])) for k in np.flatnonzero(shares)]
    return model.languages[main], float(shares[main]) * sure, mixed


def identify_languages(
    docs: DataFrame, model: LanguageModel, column: str = "language", least_known: float = 0.0
) -> DataFrame:
    """``docs`` with a new ``column`` of lang_pred (the main language),
    score (its share of the text times the certainty, 0 to 1) and languages (the
    share of every language in the chosen set).

    Only the text is read.  A NULL text, one without a letter, and every text
    under a model that has learned no language give "und" with score 0, and so does a
    text of which the known languages explain less than ``least_known``; with 0, every
    other text gets the nearest language.
    Repeated rows and other columns pass through; an empty table stays empty.
    """

    names = ("lang_pred", "score", "languages")

    @F.arrow_udf("lang_pred string, score double, languages map<string, double>")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kinds = (pa.string(), pa.float64(), pa.map_(pa.string(), pa.float64()))
        for texts in batches:
            found = [dict(zip(names, _identify(model, t.as_py(), least_known))) for t in texts]
            yield pa.array(found, pa.struct(list(zip(names, kinds))))

    # Spark would otherwise evaluate it again for a filter on the new column.
    return docs.withColumn(column, of.asNondeterministic()("text"))


def keep_identified(docs: DataFrame, least_known: float = LEAST_KNOWN) -> DataFrame:
    """The rows of ``docs`` whose language is recognised, with ``lang`` set to
    it.  Texts without letters go, and texts of which the known languages together
    explain less than ``least_known``, such as gibberish and other languages."""
    found = identify_languages(docs, fit_languages(docs), "_language", least_known)
    kept = found.where(F.col("_language.lang_pred") != UNKNOWN)
    return kept.withColumn("lang", F.col("_language.lang_pred")).select(*docs.columns)
