"""Toxicity scores from a lexicon that tolerates misspellings, read in context.

The lexicon is learned: words that labelled toxic documents hold far more often
than others.  It is kept as a trie, and each word of a text runs through the
product of that trie with a Levenshtein automaton, which finds the terms within
one edit in a single pass over the word.  A window of words around each hit tells
quotation (quote marks, verbs of saying) from abuse (words that address someone).
A small logistic model turns the sums into a score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents that the model learns from: about so many at most.
MOST_LABELLED = 40_000
LEAST_DOCUMENTS = 4
#: How much likelier a term is in toxic documents than in others.
LEAST_RATIO = 8.0
#: Terms shorter than this must match exactly.
EDIT_LETTERS = 5
WINDOW = 6
_WORDS = re.compile(r"[^\W_]+")
# Words that address a person, and verbs of saying, in English, German, French and Spanish.
_ADDRESS = frozenset("you your youre u du dich dein ihr euch tu toi te ton vous votre tú ti usted ustedes".split())
_SAYING = frozenset(
    "said says called quote quoted wrote sagte sagt nannte zitat dit disait appelé citation dijo dice llamó cita".split()
)
_QUOTES = frozenset("\"'“”„«»‘’")
_MOST_WORDS = 400_000


class FuzzyLexicon:
    """Terms in a trie, matched with up to one edit.

    A state is the set of trie nodes that a word's letters so far can have
    reached, each with the edits spent.  States and their moves are kept, so most
    words end after a few table look-ups in the state without nodes.
    """

    def __init__(self, terms: list[str]):
        self.terms = terms
        self.next: list[dict[str, int]] = [{}]
        self.term = [-1]
        for k, term in enumerate(terms):
            node = 0
            for letter in term:
                if letter not in self.next[node]:
                    self.next[node][letter] = len(self.next)
                    self.next.append({})
                    self.term.append(-1)
                node = self.next[node][letter]
            self.term[node] = k
        self.states: dict[frozenset, int] = {}
        self.nodes: list[dict[int, int]] = []
        self.moves: list[dict[str, int]] = []
        self.dead = self._state({})
        self.start = self._state({0: 0})

    def _state(self, reached: dict[int, int]) -> int:
        for node, edits in list(reached.items()):
            if not edits:  # a letter of the term is missing in the word
                for child in self.next[node].values():
                    reached.setdefault(child, 1)
        key = frozenset(reached.items())
        if key not in self.states:
            self.states[key] = len(self.nodes)
            self.nodes.append(reached)
            self.moves.append({})
        return self.states[key]

    def _move(self, state: int, letter: str) -> int:
        reached: dict[int, int] = {}
        for node, edits in self.nodes[state].items():
            child = self.next[node].get(letter)
            if child is not None:
                reached[child] = min(edits, reached.get(child, 1))
            if not edits:
                reached.setdefault(node, 1)  # a letter too many
                for other in self.next[node].values():
                    reached.setdefault(other, 1)  # another letter
        self.moves[state][letter] = found = self._state(reached)
        return found

    def match(self, word: str) -> tuple[int, int] | None:
        """The nearest term's number and its distance (0 or 1), or None."""
        state, moves = self.start, self.moves
        for letter in word:
            following = moves[state].get(letter)
            state = self._move(state, letter) if following is None else following
            if state == self.dead:
                return None
        hits = [
            (edits, self.term[node]) for node, edits in self.nodes[state].items()
            if self.term[node] >= 0 and (not edits or len(self.terms[self.term[node]]) >= EDIT_LETTERS)
        ]
        return min(hits)[::-1] if hits else None


@dataclass
class ToxicityModel:
    terms: list[str]
    odds: np.ndarray  # log of how much likelier each term is in toxic documents
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    base: float = 0.0  # the score's log odds without any labelled document


class TextScorer:
    """Finds hits and their features; keeps the words seen by this worker."""

    FEATURES = 8

    def __init__(self, model: ToxicityModel):
        self.model, self.lexicon = model, FuzzyLexicon(model.terms)
        self.hits: dict[str, tuple[int, int] | None] = {}

    def features(self, text: str | None) -> np.ndarray:
        found = np.zeros(self.FEATURES)
        found[0] = 1
        text = (text or "").lower()
        words, known = _WORDS.findall(text), self.hits
        if len(known) > _MOST_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self.lexicon.match(word)
        at = [i for i, word in enumerate(words) if known[word]]
        if not at:
            return found
        exact, near = {known[words[i]][0] for i in at if not known[words[i]][1]}, {known[words[i]][0] for i in at}
        near -= exact
        found[1] = np.log1p(self.model.odds[list(exact)].sum())
        found[2] = np.log1p(self.model.odds[list(near)].sum())
        found[3], found[4] = min(len(exact), 5), min(len(near), 5)
        places = [m.span() for m in _WORDS.finditer(text)]
        quoted = addressed = 0
        for i in at:
            a, b = max(0, i - WINDOW), min(len(words), i + WINDOW + 1)
            around = set(words[a:b])
            before, after = text[places[a][0] : places[i][0]], text[places[i][1] : places[b - 1][1] + 1]
            quoted += bool(_QUOTES.intersection(before) and _QUOTES.intersection(after) or _SAYING & around)
            addressed += bool(_ADDRESS & around)
        found[5], found[6], found[7] = quoted / len(at), addressed / len(at), np.log1p(len(at) / len(words) * 100)
        return found


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    weights = np.zeros(x.shape[1])
    hold = np.diag([1e-6, *[ridge] * (x.shape[1] - 1)])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + hold, x.T @ (y - p) - hold @ weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def sample_labelled(rows: DataFrame, most: int = MOST_LABELLED) -> DataFrame:
    """About ``most`` of the rows, chosen by a hash of doc_id; all of them if there are no
    more.  Taken from the labels alone, it is small enough to send to every task."""
    count = rows.count()
    if count <= most:
        return rows
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * most / count))


def fit_toxicity(labelled: DataFrame, most: int = MOST_LABELLED) -> ToxicityModel:
    """Learns from doc_id, text and toxic (0 or 1; rows with another value or
    without an id are left out) of about ``most`` rows, chosen by a hash of
    doc_id.  Terms come from half of these and weights from the other half, so
    the weights are not fooled by words that only one group of copies holds."""
    rows = labelled.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "text", "toxic")
    rows = sample_labelled(rows, most)
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)) == 0

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                seen[int(toxic)].update({"", *_WORDS.findall((text or "").lower())})
        words = list(seen[0] | seen[1])
        if words:
            yield pd.DataFrame({"word": words, "t": [seen[1][w] for w in words], "n": [seen[0][w] for w in words]})

    words = rows.where(half).mapInPandas(count_words, "word string, t long, n long").groupBy("word").agg(
        F.sum("t").alias("t"), F.sum("n").alias("n")
    ).checkpoint()
    all_toxic, all_other = (words.where("word = ''").agg(F.sum("t"), F.sum("n")).first() or (0, 0))
    all_toxic, all_other = all_toxic or 0, all_other or 0
    ratio = ((F.col("t") + 0.5) / (all_toxic + 1)) / ((F.col("n") + 0.5) / (all_other + 1))
    terms = (
        words.where(F.col("word") != "").where(F.col("t") >= LEAST_DOCUMENTS).withColumn("ratio", ratio)
        .where(F.col("ratio") >= LEAST_RATIO).orderBy(F.desc(F.col("t") * F.log("ratio")), "word")
        .toPandas()
    )
    model = ToxicityModel(terms["word"].tolist(), np.log(terms["ratio"].to_numpy(np.float64)))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = TextScorer(model)
        for batch in batches:
            yield pd.DataFrame({"x": [scorer.features(t) for t in batch["text"]], "toxic": batch["toxic"].astype("int32")})

    found = rows.where(~half).mapInPandas(describe, "x array<double>, toxic int").toPandas()
    if found["toxic"].nunique() == 2:
        model.weights = _fit_logistic(np.stack(found["x"]), found["toxic"].to_numpy(np.float64))
    else:
        model.weights = np.zeros(TextScorer.FEATURES)
        model.weights[0] = np.log((all_toxic + 0.5) / (all_other + 1.5))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with the columns score (0 to 1) and terms (the lexicon terms found,
    with the words that matched them).

    Only the text is read.  NULL and empty texts have no hits and get the score of
    any text without one.  Other columns, repeated rows and NULL ids pass through.
    """

    @F.pandas_udf("score double, terms map<string, string>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = TextScorer(model)
        for texts in batches:
            scores, terms = [], []
            for text in texts:
                scores.append(1 / (1 + np.exp(-np.clip(scorer.features(text) @ model.weights, -30, 30))))
                words = sorted(set(_WORDS.findall((text or "").lower()))) if scores[-1] >= 0.5 else []
                terms.append({w: model.terms[scorer.hits[w][0]] for w in words if scorer.hits.get(w)})
            yield pd.DataFrame({"score": scores, "terms": terms})

    kept = [c for c in docs.columns if c not in ("score", "terms")]
    return docs.withColumn("_toxicity", of("text")).select(*kept, "_toxicity.score", "_toxicity.terms")
