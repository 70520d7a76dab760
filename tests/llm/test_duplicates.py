"""Near duplicates, repeated passages and embedding links against plain Python."""

import math
import random

import numpy as np
import xxhash

from llm.conftest import prose
from versionmart.llm.chunk_dedup import drop_repeated_passages, without_repeated_passages
from versionmart.llm.embedding_links import link_embeddings
from versionmart.llm.groups import connected_groups
from versionmart.llm.simhash_groups import drop_near_duplicates, fingerprint_links, simhash_groups, text_fingerprint


def roots(nodes, linked):
    """The smallest node of each node's group, by plain search."""
    found = {}
    for start in sorted(nodes):
        todo = [start] if start not in found else []
        while todo:
            x = todo.pop()
            if x not in found:
                found[x] = start
                todo += linked.get(x, ())
    return found


def test_connected_groups_of_chains_and_stars(spark):
    pick = random.Random(3)
    links = [(i, i + 1) for i in range(100, 130)] + [(1, i) for i in range(200, 260)] + [(5, 5)]
    links += [(pick.randrange(300, 400), pick.randrange(300, 400)) for _ in range(60)]
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    want = roots([n for n in near if near[n] != {n}], near)
    rows = spark.createDataFrame(links + [(None, 3), (3, None)], "a long, b long")
    got = [(r["node"], r["root"]) for r in connected_groups(rows).collect()]
    assert len(got) == len(dict(got)) and dict(got) == want
    assert connected_groups(rows.limit(0)).count() == 0


def plain_fingerprint(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        text = text.replace(c, " ")
    words = [w for w in text.split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    for text in (None, "", " \t", "One", "A b C", "Éa b\x0bc d e", "a b c d e f g", prose(5, 300)):
        assert text_fingerprint(text) == plain_fingerprint(text)


def test_all_pairs_within_the_distance_are_linked(spark, monkeypatch):
    from versionmart.llm import simhash_groups as module

    monkeypatch.setattr(module, "SHARD_ROWS", 100)
    monkeypatch.setattr(module, "TASK_ROWS", 300)
    pick = random.Random(8)
    fps = {pick.getrandbits(64) for _ in range(900)}
    for fp in list(fps)[:300]:
        for _ in range(pick.randint(1, 3)):
            fps.add(fp ^ sum(1 << b for b in pick.sample(range(64), pick.randint(1, 6))))
    fps = np.array(sorted(fps), np.uint64)
    near = {int(x): [int(y) for y in fps[np.bitwise_count(fps ^ x) <= 4]] for x in fps}
    want = roots(near, near)
    signed = [(int(x),) for x in fps.view(np.int64)]
    links = fingerprint_links(spark.createDataFrame(signed, "fp long").repartition(5), 4).collect()
    got = {}
    for a, b in links:
        a, b = a % 2**64, b % 2**64
        got.setdefault(a, set()).add(b)
        got.setdefault(b, set()).add(a)
    assert roots(near, got) == want


def test_groups_of_documents(spark, odd_docs):
    rows = odd_docs.select("doc_id", "text").collect()
    got = simhash_groups(odd_docs).collect()
    assert len(got) == len(rows)
    prints = {r["doc_id"]: plain_fingerprint(r["text"]) for r in rows if r["doc_id"] is not None}
    near = {i: [j for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4] for i in prints}
    assert {r["doc_id"]: r["component_id"] for r in got if r["doc_id"] is not None} == roots(prints, near)
    # The row without id and text shares the group of the blank texts.
    assert (None, 5) in {(r["doc_id"], r["component_id"]) for r in got}

    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = sorted(r["doc_id"] or 0 for r in kept.collect())
    assert ids == sorted([0, 0, *set(roots(prints, near).values())])
    assert drop_near_duplicates(odd_docs.limit(0)).count() == 0


def test_repeated_passages_are_cut_once(spark):
    shared = [prose(100 + k, 60) for k in range(12)]
    docs, want = [], {}
    for k, passage in enumerate(shared):
        docs += [(10 * k + j, f"{prose(1000 + 10 * k + j, 40)} {passage} {prose(5000 + 10 * k + j, 30 + j)}") for j in range(3)]
    docs += [(900 + k, prose(9000 + k, 150)) for k in range(20)]
    got = {r["doc_id"]: r for r in drop_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    for doc_id, text in docs:
        row = got[doc_id]
        if doc_id >= 900 or doc_id % 10 == 0:
            assert row["text"] == text and row["removed"] == []
            continue
        cut = sum(len(r["passage"].split()) for r in row["removed"])
        assert 16 <= cut <= 60 and all(r["passage"].strip() in shared[doc_id // 10] for r in row["removed"])
        raw = text.encode()
        assert all(raw[r["start"] : r["end"]].decode() == r["passage"] for r in row["removed"])
        assert len(row["text"].split()) == len(text.split()) - cut


def test_known_phrases_in_a_new_order_stay(spark):
    pick = random.Random(21)
    words = prose(7, 12).split()
    docs = [(k, " ".join(pick.choices(words, k=100))) for k in range(300)]
    docs += [(300, " ".join(pick.choices(words, k=5_000))), (301, f"{docs[0][1]} {prose(8, 30)} {docs[0][1]}")]
    got = {r["doc_id"]: r for r in drop_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert all(got[k]["text"] == text and got[k]["removed"] == [] for k, text in docs[:-1])
    assert sum(len(r["passage"].split()) for r in got[301]["removed"]) > 150


def test_passages_of_odd_documents(odd_docs):
    got = drop_repeated_passages(odd_docs)
    assert got.columns == [c for c in odd_docs.columns if c != "removed"] + ["removed"]
    rows = got.collect()
    assert len(rows) == odd_docs.count()
    text = {r["doc_id"]: r["text"] for r in rows}
    assert text[2] == "" and text[5] is None and text[6] == "" and text[1] and len(text[11]) == 200_000
    assert [r["text"] for r in rows if r["doc_id"] == 4] == [prose(4, 200, "de")] * 2
    assert len(text[13].split()) < 150
    plain = without_repeated_passages(odd_docs)
    assert plain.dtypes == odd_docs.dtypes and plain.where("doc_id = 2").first()["n_chars"] == 0
    assert without_repeated_passages(odd_docs.limit(0)).count() == 0


def test_embedding_links_match_all_pairs(spark, monkeypatch):
    from versionmart.llm import embedding_links as module

    monkeypatch.setattr(module, "INTERVAL", 64)
    monkeypatch.setattr(module, "BLOCK", 8)
    pick = np.random.default_rng(4)
    centres = pick.normal(size=(30, 8))
    rows = []
    for i in range(500):
        v = centres[i % 30] + pick.normal(size=8) * pick.choice([0.02, 0.1, 0.3])
        rows.append((i, [float(x) for x in v.astype(np.float32)], int(i % 3)))
    rows += [(600 + i, rows[i % 4][1], rows[i % 4][2]) for i in range(40)]
    rows += [
        (700, None, 1), (701, [0.0] * 8, 1), (702, [1.0, None] + [0.0] * 6, 1), (703, [math.nan] + [1.0] * 7, 1),
        (704, [math.inf] + [1.0] * 7, 1), (705, rows[0][1], None), (706, [1.0, 2.0], 1), (707, [2.0, 4.0], 1),
    ]

    def cosine(a, b):
        a, b = (np.array(x, np.float32).astype(np.float64) for x in (a, b))
        return a @ b / math.sqrt((a @ a) * (b @ b))

    sound = [r for r in rows if r[0] < 700 or r[0] > 705]
    near = {r[0]: [] for r in rows}
    for a in sound:
        near[a[0]] = [b[0] for b in sound if a is not b and a[2] == b[2] and len(a[1]) == len(b[1]) and cosine(a[1], b[1]) >= 0.98]
    want = roots(near, near)
    got = link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(4))
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in got.collect()} == {
        i: (len(near[i]), want[i], want[i] == i) for i in near
    }
    assert got.count() == len(rows)
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert link_embeddings(empty).count() == 0
