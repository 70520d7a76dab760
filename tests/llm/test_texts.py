"""Languages, quality rules, toxicity and source mixing on made-up texts."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from llm.conftest import prose
from versionmart.llm.fertility_rules import duplicate_lines, judge_quality, main_script, repeated_words
from versionmart.llm.language_mixture import (
    CELLS, LanguageModel, fit_languages, identify_languages, keep_identified, mixture,
)
from versionmart.llm.source_mixing import leaf_budgets, mix_documents, mix_sources
from versionmart.llm.toxicity import FuzzyLexicon, fit_toxicity, score_toxicity


def test_languages_and_mixtures(spark):
    known = spark.createDataFrame(
        [(k, prose(k, 80, lang), lang) for k in range(40) for lang in ("en", "de")], "doc_id long, text string, lang string"
    )
    model = fit_languages(known)
    assert model.languages == ["de", "en"]
    texts = [(k, prose(500 + k, 40, lang), lang) for k in range(30) for lang in ("en", "de")]
    texts.append((99, prose(900, 150) + " " + prose(901, 50, "de"), "en"))
    texts += [(100, None, "und"), (101, "", "und"), (102, "12 !? 7", "und"), (103, "½ ²", "und")]
    rows = identify_languages(spark.createDataFrame(texts, "doc_id long, text string, lang string"), model).collect()
    assert all(r["language"]["lang_pred"] == r["lang"] for r in rows)
    mixed = next(r["language"]["languages"] for r in rows if r["doc_id"] == 99)
    assert mixed["de"] == pytest.approx(0.25, abs=0.08)
    assert all(0 <= r["language"]["score"] <= 1 for r in rows)


def test_languages_of_odd_documents(odd_docs):
    kept = keep_identified(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert {1, 2, 3, 4, 12} <= set(ids) and not {5, 6, 7, 8} & set(ids) and ids.count(4) == 2
    assert keep_identified(odd_docs.limit(0)).count() == 0


def test_every_language_of_a_mixed_text_is_found():
    pick = np.random.default_rng(3)
    cells = pick.dirichlet(np.full(CELLS, 0.05), 6).astype(np.float32) + np.float32(1e-9)
    cells[5] = 0.7 * cells[1] + 0.3 * cells[5]  # a close relative of the second language
    cells /= cells.sum(axis=1, keepdims=True)
    model = LanguageModel(list("abcdef"), cells, np.log(cells))
    for want in ([0.4, 0.3, 0.1, 0.1, 0.1, 0], [0.25, 0.25, 0.25, 0.25, 0, 0], [0.5, 0.4, 0.1, 0, 0, 0], [1, 0, 0, 0, 0, 0]):
        parts = [pick.choice(CELLS, int(8_000 * w), p=c / c.sum()) for w, c in zip(want, cells.astype(np.float64))]
        shares, sure = mixture(model, np.concatenate(parts))
        assert shares == pytest.approx(want, abs=0.03) and sure > 0.99


def test_languages_are_identified_once_for_filter_and_result(spark, odd_docs):
    plan = keep_identified(odd_docs.select("doc_id", "text", "lang"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_gibberish_has_no_language(spark):
    # Random letters, made up as corrupted text.
    pick = random.Random(4)
    noise = [" ".join("".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(n)) for n in (12, 60, 400)]
    rows = [(k, prose(k, 80, lang), lang) for k in range(40) for lang in ("en", "de")]
    rows += [(100 + k, prose(700 + k, 1 + k % 5, "en"), None) for k in range(30)] + [(200 + k, x, None) for k, x in enumerate(noise)]
    kept = keep_identified(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(r[0] for r in rows if r[0] < 200)


def test_base_measures():
    assert repeated_words(b"a b c d a b c e".split()) == 6
    assert repeated_words(b"a a a a".split()) == 4
    assert repeated_words(b"a b c".split()) == 0
    assert duplicate_lines(b"x\ny\nx\n\n \n\nx") == 2


def test_main_script_counts_all_letters():
    han = "".join(map(chr, range(0x4E00, 0x4E00 + 600)))
    assert main_script(han + " the tree" * 40) == "CJK"
    assert main_script("12 !") == "NONE" and main_script("один two") == "CYRILLIC"


def test_repeated_words_match_a_plain_count():
    pick = random.Random(2)
    for _ in range(200):
        words = [pick.choice("abcd").encode() for _ in range(pick.randint(0, 40))]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert repeated_words(words) == len(inside)


def test_quality_bands(spark, odd_docs):
    # Made-up prose, and the same kind of text with symbols after each word.
    rows = [(k, prose(k, 150), "en") for k in range(80)]
    rows += [(100 + k, " ".join(f"{w}%$#{w[:1]}" for w in prose(k, 150).split()), "en") for k in range(5)]
    got = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert all(r["kept"] == (r["doc_id"] < 100) for r in got)
    odd = {r["doc_id"]: r for r in judge_quality(odd_docs).collect()}
    assert odd[5]["n_words"] == 0 and odd[5]["base_failed"] and not odd[5]["kept"]
    assert odd[13]["base_failed"] and odd[8]["n_words"] == 3
    text = odd_docs.where("doc_id = 14").first()["text"]
    assert odd[14]["word_chars"] == len("".join(re.findall("[^\x20\x09-\x0d]+", text)))
    assert judge_quality(odd_docs).count() == odd_docs.count() and judge_quality(odd_docs.limit(0)).count() == 0


def test_copies_do_not_narrow_the_quality_bands(spark):
    rows = [(k, prose(k, 150), "en") for k in range(80)] + [(100 + k, prose(0, 150), "en") for k in range(300)]
    assert judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).where("not kept").count() == 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_lexicon_finds_every_word_within_one_edit():
    pick = random.Random(6)
    terms = sorted({"".join(pick.choices("abc", k=pick.randint(3, 8))) for _ in range(40)})
    lexicon = FuzzyLexicon(terms)
    for _ in range(3000):
        word = "".join(pick.choices("abcd", k=pick.randint(1, 9)))
        near = [edits(word, t) for t in terms if edits(word, t) <= (1 if len(t) >= 5 else 0)]
        found = lexicon.match(word)
        assert (found is None) == (not near)
        assert found is None or found[1] == min(near) == edits(word, terms[found[0]])


def test_toxicity_of_misspelled_terms(spark, odd_docs):
    # Invented insults stand for real ones.
    insults = ["grumblor", "snivelpot", "wretchkin"]
    rows = []
    for k in range(300):
        words = prose(k, 60).split()
        if k % 3 == 0:
            for i in (10, 30, 50):
                words[i] = insults[(k + i) % 3]
        rows.append((k, " ".join(words), int(k % 3 == 0)))
    model = fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert set(insults) <= set(model.terms)
    new = [(1, prose(901, 40) + " grumblor snivelpott wretchkin " + prose(902, 20), 1), (2, prose(903, 60), 0), (3, None, 0), (4, "", 0)]
    scored = score_toxicity(spark.createDataFrame(new, "doc_id long, text string, toxic int"), model).collect()
    assert all((r["score"] >= 0.5) == bool(r["toxic"]) for r in scored)
    assert scored[0]["terms"]["snivelpott"] == "snivelpot"
    odd = score_toxicity(odd_docs, model)
    assert odd.count() == odd_docs.count() and odd.where("score between 0 and 1").count() == odd.count()
    nothing = fit_toxicity(spark.createDataFrame([], "doc_id long, text string, toxic int"))
    assert score_toxicity(odd_docs, nothing).where("score between 0 and 1").count() == odd.count()


def test_short_words_can_be_toxic(spark):
    # An invented insult stands for real ones.
    rows = [(k, prose(k, 60) + " zug" * (k % 3 == 0) + " " + prose(k + 500, 9), int(k % 3 == 0)) for k in range(300)]
    model = fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert "zug" in model.terms
    new = spark.createDataFrame([(1, prose(901, 40) + " zug " + prose(902, 20)), (2, prose(903, 60))], "doc_id long, text string")
    assert [r["score"] >= 0.5 for r in score_toxicity(new, model).orderBy("doc_id").collect()] == [True, False]


def shares(tree, weights, budget):
    """Deals a budget to {child: supply} by weight, again and again among those
    that still have some."""
    given = dict.fromkeys(tree, 0.0)
    while budget > 1e-9:
        open_ = [c for c in tree if tree[c] - given[c] > 1e-9 and weights.get(c, 1.0) > 0]
        if not open_:
            break
        total, left = sum(weights.get(c, 1.0) for c in open_), 0.0
        for c in open_:
            part = budget * weights.get(c, 1.0) / total
            taken = min(part, tree[c] - given[c])
            given[c] += taken
            left += part - taken
        budget = left
    return given


def test_budgets_fill_siblings_first(spark):
    pick = random.Random(5)
    leaves = [(a, b, pick.choice([0, 5, 100, 1000, 9000])) for a in "pqr" for b in (*"uvwxyz", None)]
    weights = {"a": {"p": 3.0, "q": 1.0, "r": 0.5}, "b": {"u": 5.0, "v": 0.0, "w": 2.0}}
    frame = spark.createDataFrame(leaves, "a string, b string, available long")
    for budget in (0, 100, 5_000, 30_000, 10**7):
        top = shares({a: 2.0 * sum(n for x, _, n in leaves if x == a) for a in "pqr"}, weights["a"], budget)
        got = {(r["a"], r["b"]): r["budget"] for r in leaf_budgets(frame, ["a", "b"], weights, budget, 2).collect()}
        for a in "pqr":
            want = shares({b: 2.0 * n for x, b, n in leaves if x == a}, weights["b"], top[a])
            for b, n in want.items():
                assert got[a, b] == pytest.approx(n, abs=1e-3)


def test_mix_meets_its_budgets(spark, odd_docs):
    rows = [(k, prose(k, 20 + k % 50), "en" if k % 4 else "de", f"s{k % 3}") for k in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    weights = {"lang": {"en": 1.0, "de": 1.0}}
    mixed = mix_sources(docs, ["lang", "source"], weights, budget=24_000, epochs=2)
    sums = {(r["lang"], r["source"]): r["n"] for r in mixed.groupBy("lang", "source").agg(F.sum("n_tokens").alias("n")).collect()}
    assert len(sums) == 6 and all(abs(n - 4_000) <= 35 for n in sums.values())
    again = mix_sources(docs.repartition(7), ["lang", "source"], weights, budget=24_000, epochs=2)
    assert sorted(map(str, again.collect())) == sorted(map(str, mixed.collect()))
    # No document is read a second time before all of its leaf were read once.
    twice = mix_sources(docs, ["lang", "source"], {"lang": {"en": 0.0}}, budget=20_000, epochs=2)
    assert twice.where("lang = 'en'").count() == 0 and twice.where("epoch = 0").count() == 300
    odd = mix_documents(odd_docs)
    assert odd.where("doc_id = 12").count() >= 1 and mix_documents(odd_docs.limit(0)).count() == 0
