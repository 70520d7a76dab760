"""Packing, token stores and archives: everything put in comes out again."""

import gzip
import heapq
import json
import random
from functools import lru_cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from llm.conftest import prose
from versionmart.llm.packing import balance, fill_windows, pack_documents
from versionmart.llm.token_files import Codebook, code_lengths, read_tokens, write_tokens
from versionmart.llm.tokens import WordwiseEncoder, tokenizer_file
from versionmart.llm.warc import read_records, register_warc, write_pages


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def vocabulary(request):
    return tokenizer_file(request.param)


@lru_cache
def tokenizer(path):
    found = Tokenizer.from_file(path)
    found.encode_special_tokens = True
    return found


def whole_ids(path, text):
    return tokenizer(path).encode(text or "", add_special_tokens=False).ids


def test_words_encode_as_whole_texts(vocabulary):
    pick = random.Random(1)
    parts = [
        "word", "Word,", "it's", "don't", " ", "  ", "\n", "\n\n", "\t", " ", " ", "é", "é", "中文", "¼", "x²", "!?",
        "'s", "'", '"', "3.14", "a_b", "<|endoftext|>", "\x1c", "\x85", ".", ",", "🙂", "ǅ", "ſt", "İ", "Σς", "()", "#tag", "́",
    ]
    encoder = WordwiseEncoder(vocabulary)
    for _ in range(1500):
        text = "".join(pick.choice(parts) + pick.choice(["", " ", ""]) for _ in range(pick.randint(0, 14)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole_ids(vocabulary, text), repr(text)


def test_neighbouring_texts_encode_as_each_alone(vocabulary):
    texts = [prose(k, 2_000) for k in range(30)] + [None, "", "odd\x85 text", prose(1, 2_000)]
    together = list(WordwiseEncoder(vocabulary, 3_000).encode_all(texts))
    assert [np.frombuffer(x, "<u4").tolist() for x in together] == [whole_ids(vocabulary, t) for t in texts]


def test_balanced_windows():
    pick = np.random.default_rng(1)
    for items, windows in ((1, 1), (5, 9), (40, 7), (700, 200), (2048, 600)):
        sizes = pick.integers(1, 2048, items)
        slot = balance(sizes, windows)
        assert slot.min() >= 0 and slot.max() < windows
        if items > 3 * windows:
            sums = np.bincount(slot, sizes, windows)
            assert sums.max() - sums.min() <= 0.1 * sums.mean()
    sizes = pick.integers(1, 2048, 900)
    filled = fill_windows(sizes, 2048)
    assert len(filled) == -(-sizes.sum() // 2048) and max(sum(p[2] for p in w) for w in filled) <= 2048
    pieces = sorted(p for w in filled for p in w)
    for item, size in enumerate(sizes):
        at = 0
        for _, start, length in (p for p in pieces if p[0] == item):
            assert start == at and length > 0
            at += length
        assert at == size


def test_packed_pieces_hold_every_id(odd_docs):
    path = tokenizer_file("word_bpe_49k.json")
    rows = pack_documents(odd_docs).collect()
    want = sorted(whole_ids(path, r["text"]) + [1] for r in odd_docs.select("text").collect())
    held, got = {}, []
    for r in sorted(rows, key=lambda r: (r["doc_id"] or 0, r["doc_tokens"], r["start"], r["sequence_id"])):
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"]
        key = (r["doc_id"], r["doc_tokens"])
        if r["start"] == 0 or key not in held:
            held.setdefault(key, []).append([])
        next(x for x in held[key] if len(x) == r["start"]).extend(ids)
    got = sorted(x for parts in held.values() for x in parts)
    assert got == want
    windows = {}
    for r in rows:
        windows.setdefault(r["sequence_id"], []).append((r["offset"], r["length"], r["sequence_length"]))
    for pieces in windows.values():
        at = 0
        for offset, length, full in sorted(pieces):
            assert offset == at
            at += length
        assert at == full <= 2048
    assert pack_documents(odd_docs.limit(0)).count() == 0


def test_code_lengths_are_the_best():
    pick = np.random.default_rng(2)
    for size in (2, 3, 17, 300):
        counts = np.floor(pick.pareto(0.6, size) + 1).astype(np.int64)
        bits = code_lengths(counts, 40)
        heap, cost = sorted(counts.tolist()), 0
        while len(heap) > 1:
            both = heapq.heappop(heap) + heapq.heappop(heap)
            cost += both
            heapq.heappush(heap, both)
        assert int((bits * counts).sum()) == cost
        short = code_lengths(counts, 9)
        assert short.max() <= 9 and sum(2.0**-b for b in short) == 1
    assert code_lengths(np.array([0, 7, 0])).tolist() == [0, 1, 0] and code_lengths(np.zeros(3)).tolist() == [0, 0, 0]


def test_codes_round_trip():
    pick = np.random.default_rng(3)
    for size, count in ((1, 5), (2, 129), (5000, 1), (5000, 70_001)):
        ids = np.minimum(pick.zipf(1.2, count) - 1, size - 1).astype(np.uint32)
        codes = Codebook(code_lengths(np.bincount(ids, minlength=size)))
        marks, payload = codes.encode(ids)
        assert (codes.decode(marks, payload, count) == ids).all()


def test_token_store_round_trip(spark, odd_docs, tmp_path):
    path = tokenizer_file("byte_bpe_50k.json")
    write_tokens(odd_docs.repartition(5), str(tmp_path / "store"))
    rows = sorted(read_tokens(spark, str(tmp_path / "store")).collect(), key=lambda r: r["start"])
    at = 0
    for r in rows:
        assert r["start"] == at and len(r["ids"]) == 4 * r["n_tokens"]
        at += r["n_tokens"]
    assert [r["doc_id"] or 0 for r in rows] == sorted(r["doc_id"] or 0 for r in odd_docs.collect())
    got = sorted((r["doc_id"] or 0, np.frombuffer(r["ids"], "<u4").tolist()) for r in rows)
    assert got == sorted((r["doc_id"] or 0, whole_ids(path, r["text"]) + [2]) for r in odd_docs.collect())
    write_tokens(odd_docs.limit(0), str(tmp_path / "empty"))
    assert read_tokens(spark, str(tmp_path / "empty")).count() == 0


def test_archive_round_trip(spark, tmp_path):
    long = "<p>" + prose(1, 60) + "</p>"
    pages = [
        (3, "http://a.example/3", long), (1, "http://a.example/1\r\nX: y", long), (2, None, long), (4, "http://é.example", "short"),
        (5, "http://a.example/5", "short"), (6, "http://a.example/6", None), (7, "http://a.example/7", ""), (1, "http://b.example", long),
        (8, "http://a.example/8", "\r\n\r\n" + "ü" * 300_000), (None, "http://a.example/0", long),
    ]
    folder = str(tmp_path / "warc")
    write_pages(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), folder)
    records = spark.read.format("warc").load(folder)
    rows = [r for r in records.collect() if r["record_type"] != "warcinfo"]
    assert len(rows) == len(pages)
    of = {r["record_id"]: r for r in rows}
    for page_id, _, html in pages:
        if page_id is None:
            continue
        row, raw = of[f"urn:page:{page_id}"], (html or "").encode()
        assert row["payload_length"] == len(raw)
        if html == long and page_id != 1:
            assert (row["record_type"], row["refers_to"], row["payload"]) == ("revisit", "urn:page:1", None)
        else:
            assert (row["record_type"], row["refers_to"], row["payload"]) == ("response", None, raw)
    assert sum(r["record_type"] == "revisit" for r in rows) == 3
    assert read_records(spark, folder, record_type=["revisit"], refers_to=["urn:page:1"]).count() == 3
    bare = read_records(spark, folder, payload=False)
    assert bare.where("payload is not null").count() == 0 and bare.count() == records.count()
    empty = str(tmp_path / "none")
    write_pages(spark.createDataFrame([], "page_id long, url string, html string"), empty)
    assert spark.read.format("warc").load(empty).where("record_type != 'warcinfo'").count() == 0


def test_archives_of_other_writers(spark, tmp_path):
    """Members without lengths in their gzip headers, and a cut-off file."""
    register_warc(spark)
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:%d>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    data = b"".join(gzip.compress(record % k) for k in range(3))
    (tmp_path / "a.warc.gz").write_bytes(data)
    (tmp_path / "_files.json").write_text(json.dumps([["a.warc.gz", len(data)]]))
    rows = spark.read.format("warc").load(str(tmp_path)).collect()
    assert [(r["record_id"], bytes(r["payload"])) for r in rows] == [(f"urn:x:{k}", b"hello") for k in range(3)]
    (tmp_path / "a.warc.gz").write_bytes(data[:-9])
    with pytest.raises(Exception, match="ends inside"):
        spark.read.format("warc").load(str(tmp_path)).collect()


def test_archives_grow_by_appending(spark, tmp_path):
    folder = str(tmp_path / "pages")
    for k in range(3):
        write_pages(spark.createDataFrame([(k, f"http://a/{k}", "x")], "page_id long, url string, html string"), folder)
    read = lambda: sorted(r["record_id"] for r in read_records(spark, folder, record_type=["response"]).collect())
    assert read() == [f"urn:page:{k}" for k in range(3)]
    one = read_records(spark, folder, record_id=["urn:page:1"]).localCheckpoint()
    one.write.format("warc").mode("overwrite").save(folder)
    assert read() == ["urn:page:1"]
