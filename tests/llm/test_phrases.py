"""Collocations, compared with counting every phrase in plain Python."""

import re
from collections import Counter, defaultdict

from llm.conftest import prose
from versionmart.llm import phrases
from versionmart.llm.phrases import find_collocations


def plain_collocations(rows, least, top):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                counts.update((lang, tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    common = {k: n for k, n in counts.items() if len(k[1]) > 1 and n >= least}
    inner = {
        (lang, p[i : i + size]) for (lang, p), n in common.items() for size in range(2, len(p))
        for i in range(len(p) - size + 1) if 100 * n >= 80 * common[lang, p[i : i + size]]
    }
    ranked = defaultdict(list)
    for (lang, p), n in common.items():
        if (lang, p) not in inner:
            cuts = [(counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p))]
            score, k = min((2_000_000 * n // (a + b), k) for k, (a, b) in enumerate(cuts))
            ranked[lang].append((-score, -n, " ".join(p).encode(), *cuts[k]))
    return sorted(
        (lang, i + 1, p.decode(), -n, a, b, total[lang], -score)
        for lang, found in ranked.items() for i, (score, n, p, a, b) in enumerate(sorted(found)[:top])
    )


def test_collocations_equal_plain_counts(spark, odd_docs, monkeypatch):
    rows = [(r["lang"], r["text"]) for r in odd_docs.collect()]
    rows += [("en", f"The Ing, said {'new york city hall ' * (k % 3)}\x85 É {prose(k % 5, 60)}. New  York\tcity") for k in range(90)]
    rows += [(None, "der die das! der die das ß")] * 12 + [("de", "...,,,"), ("en", "x")]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(4)
    for words in (200_000, 300):  # one index for each task, and many
        monkeypatch.setattr(phrases, "SHARD_WORDS", words)
        for least, top in ((10, 40), (3, 2_000)):
            got = sorted(tuple(r) for r in find_collocations(docs, least, top).collect())
            assert got == plain_collocations(rows, least, top) and len(got) > 20


def test_nothing_to_count(spark):
    docs = spark.createDataFrame([(None, None), ("en", ""), ("en", " . ")], "lang string, text string")
    assert find_collocations(docs).count() == 0 and find_collocations(docs.limit(0)).count() == 0
