"""Runs of repeated words, compared with trying every period."""

import hashlib
import random
from fractions import Fraction

from versionmart.llm.queries import repetition
from versionmart.llm.word_runs import find_repetition


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j + q - i
            own = words[i : i + length]
            if length >= max(6, 4 * q) and not any(own[p:] == own[:-p] for p in range(1, q)):
                found.append((i, length, q))
            i = j + 1
    return sorted((a, n, q) for a, n, q in found)


def made_up_texts() -> list[str]:
    pick = random.Random(5)
    texts = ["", "a", "a a a a a", "a a a a a a", "a b " * 4, "a b c " * 200]
    for _ in range(400):
        words = []
        for _ in range(pick.randint(1, 5)):
            root = [f"w{pick.randint(0, pick.choice([1, 3, 50]))}" for _ in range(pick.choice([1, 2, 3, 4, 7, 8, 9, 16, 31, 90]))]
            if pick.random() < 0.4:
                root = root[:2] * 4 + ["end"]
            words += (root * 8)[: pick.randint(1, 7 * len(root))]
        texts.append(" ".join(words))
    return texts + texts[-20:]


def test_runs_equal_those_of_every_period(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    want = [plain_runs(t.split()) for t in texts]
    assert sum(map(len, want)) > 500
    for r in find_repetition(docs).collect():
        runs = want[r["doc_id"]]
        assert [(x["start"], x["length"], x["period"]) for x in r["repetition"]["runs"]] == runs
        gone = {i for a, n, q in runs for i in range(a + q, a + n)}
        assert r["repetition"]["collapsed"] == " ".join(w for i, w in enumerate(texts[r["doc_id"]].split()) if i not in gone)


def test_long_periods(spark):
    root = [f"w{i * i % 977}" for i in range(1_500)]
    text = " ".join(["start", *(root * 5)[:6_400], "end"])
    found = find_repetition(spark.createDataFrame([(text,)], "text string")).first()["repetition"]["runs"]
    assert [tuple(r) for r in found] == plain_runs(text.split())


def test_digests_and_strongest_run(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")
    for r in repetition(docs).collect():
        runs = plain_runs(texts[r["doc_id"]].split()) if r["doc_id"] >= 0 else []
        assert r["n_runs"] == len(runs)
        lines = "".join(f"{a},{n},{q}\n" for a, n, q in runs)
        assert r["runs_sha256"] == hashlib.sha256(lines.encode()).hexdigest() and r["collapsed_sha256"]
        best = max(runs, key=lambda x: (Fraction(x[1], x[2]), -x[0], -x[2]), default=None)
        assert (r["start"], r["length"], r["period"]) == (best or (None, None, None))
        assert r["exponent_milli"] == (1000 * best[1] // best[2] if best else None)


def test_odd_documents(odd_docs):
    found = find_repetition(odd_docs)
    assert found.columns == [*odd_docs.columns, "repetition"] and found.count() == odd_docs.count()
    rows = {r["doc_id"]: r["repetition"] for r in found.collect() if r["doc_id"]}
    assert rows[5]["runs"] == [] and rows[5]["collapsed"] == "" and rows[13]["collapsed"] == "the ing"
    assert find_repetition(odd_docs.limit(0)).count() == 0
