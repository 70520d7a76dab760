import random

import pytest

#: Invented words; none of the texts below is real.
SYLLABLES = {
    "en": "the ing tion er st wh ou th nd ly".split(),
    "de": "ein ung ver sch keit zu der ich ge lich".split(),
}


def prose(seed: int, words: int, lang: str = "en") -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=pick.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with NULLs, repeats, extremes and clashing extra columns."""
    base = prose(1, 120)
    rows = [
        (1, base, "en", "s1"), (2, base, "en", "s1"), (3, base + " and more", None, "s2"),
        (4, prose(4, 200, "de"), "de", None), (4, prose(4, 200, "de"), "de", None), (5, None, "en", "s1"),
        (6, "", "en", "s1"), (7, " \n\t ", None, None), (8, "12 34 !!", "en", "s1"), (9, "x", "en", "s2"),
        (None, prose(10, 80), "en", "s1"), (None, None, None, None), (11, "a" * 200_000, "en", "s1"),
        (12, prose(12, 30_000), "en", "s1"), (13, "the ing " * 300, "en", "s1"), (14, "ß é 中文   \x1c \x85 end", "xx", "s3"),
    ]
    extra = "score double, digest long, fp long, node long, language_score int, n_tokens int, removed int, epoch int"
    return spark.createDataFrame(
        [(*r, len(r[1] or ""), 0.5, 1, 2, 3, 4, 5, 6, 7) for r in rows],
        f"doc_id long, text string, lang string, source string, n_chars long, {extra}",
    )
