"""Personal data, compared with plain searches.  All addresses and numbers are made up."""

import hashlib
import random
import re

from versionmart.llm.personal_data import find_personal_data
from versionmart.llm.queries import personal_data_spans


def luhn(number: str) -> bool:
    digits = [int(d) for d in reversed(number)]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    found = [(m.start(), k, m.end(), name) for k, (name, p, ok) in enumerate(kinds) for m in re.finditer(p, text) if ok(m)]
    return [(a, b, name) for a, _, b, name in sorted(found)]


def random_texts() -> list[str]:
    pick = random.Random(11)
    parts = ["a", "b_c", "@", "@x.de", ".", "..", "-", " ", " ", "+1", "+49 ", "(030) ", "4111111111111111", "255", "256", "007",
             "1.2.3.4", "12", "5", "%", "é", "𝄞", "4000 0000 0000 0002", "0", "00000", "x@y", "\n", "555-0100"]
    return ["".join(pick.choices(parts, k=pick.randint(1, 14))) for _ in range(3_000)]


def test_certain_kinds_equal_plain_searches(spark):
    texts = random_texts()
    rows = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = 0
    for r in rows:
        spans = [(s["start"], s["end"], s["kind"]) for s in r["personal_data"] if s["kind"] not in ("iban", "local_phone")]
        assert spans == plain_spans(r["text"]), r["text"]
        found += len(spans)
    assert found > 1_000


def test_checksums_and_context_decide(spark):
    texts = {
        "Pay to DE89 3704 0044 0532 0130 00 now": ["iban"],
        "Pay to DE88 3704 0044 0532 0130 00 now": [],
        "GB82WEST12345698765432": ["iban"],
        "call me: (030) 555 0142": ["local_phone"],
        "total of (030) 555 0142 units": [],
        "call +49 (030) 555 0142": ["phone"],
    }
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    for r in find_personal_data(docs).collect():
        assert [s["kind"] for s in r["personal_data"]] == texts[r["text"]], r["text"]
    cards = ["my credit card 4111111111111111", "4111111111111111", "order 4111111111111111"]
    docs = spark.createDataFrame(list(enumerate(cards)), "k int, text string")
    scores = [r["personal_data"][0]["score"] for r in sorted(find_personal_data(docs).collect())]
    assert scores[0] > scores[1] > scores[2]


def test_odd_and_long_documents(spark, odd_docs):
    found = find_personal_data(odd_docs)
    assert found.columns == [*odd_docs.columns, "personal_data"]
    assert found.count() == odd_docs.count() and found.where("size(personal_data) > 0").count() == 0
    assert find_personal_data(odd_docs.limit(0)).count() == 0
    many = spark.createDataFrame([("ab@c.de " * 5_000,), ("7" * 500_000,), ("x" * 500_000 + "@",)], "text string")
    counts = [len(r["personal_data"]) for r in find_personal_data(many).collect()]
    assert counts == [5_000, 0, 0]
    last = find_personal_data(many).first()["personal_data"][-1]
    assert (last["start"], last["end"]) == (8 * 4_999, 8 * 4_999 + 7)


def test_digests_of_spans(spark, tmp_path):
    texts = [*random_texts()[:300], None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for r in personal_data_spans(spark, str(tmp_path)).collect():
        spans = plain_spans(texts[r["doc_id"]] or "")
        line = ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)
        assert r["base_sha256"] == hashlib.sha256(line.encode()).hexdigest()
        assert (r["n_email"], r["n_ip"], r["n_card"], r["n_phone"]) == tuple(
            sum(s[2] == k for s in spans) for k in ("email", "ip", "card", "phone")
        )
        assert set(line.split(",")) <= set(r["spans"].split(","))
