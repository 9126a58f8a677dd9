"""Repeated passages against a count of every window. All texts are made up for the test."""

import hashlib
import random
from collections import Counter

import numpy as np

from ballotlens.llm import repeated_passages
from ballotlens.llm.key_filter import KeyFilter
from ballotlens.llm.repeated_passages import PASSAGE_BYTES, passage_report, repeated_windows


def plain_windows(texts, size):
    joined, places = b"\0".join([*texts, b""]), []
    seen, at = Counter(), 0
    for text in texts:
        for i in range(len(text) - size + 1):
            places.append((at + i, text[i : i + size]))
            seen[text[i : i + size]] += 1
        at += len(text) + 1
    assert len(joined) == at
    return [p for p, w in places if seen[w] > 1]


def test_backward_extension_finds_all_repeated_windows():
    rng = random.Random(8)
    for size in (1, 2, 5, 12):
        for _ in range(60):
            texts = [bytes(rng.choices(b"\0ab\xff", k=rng.randrange(30))) for _ in range(rng.randrange(1, 8))]
            texts.append(rng.choice(texts)[: rng.randrange(30)])
            assert repeated_windows(texts, size).tolist() == plain_windows(texts, size), (texts, size)


def plain(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + PASSAGE_BYTES] for d in data for i in range(len(d) - PASSAGE_BYTES + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - PASSAGE_BYTES + 1):
            if seen[d[i : i + PASSAGE_BYTES]] > 1:
                gone[i : i + PASSAGE_BYTES] = b"\1" * PASSAGE_BYTES
        kept = bytes(c for c, g in zip(d, gone, strict=True) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def test_documents_match_a_count_of_all_windows(spark):
    rng = random.Random(9)
    text = lambda n: "".join(rng.choices("abcdé \n", k=n))
    shared = [text(n) for n in (150, 199, 210, 260, 700)]
    texts = [None, "", text(199), "a" * 201, "a" * 500, "ab" * 300, text(900)]
    for _ in range(60):
        texts.append("".join(text(rng.randrange(300)) + rng.choice(shared)[rng.randrange(30) :] for _ in range(rng.randrange(1, 4))))
    texts += texts[-3:] + [texts[20][:300] + "X" + texts[20][300:]]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(None, texts[30], 0), (5, texts[5], 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, digest int")
    found = passage_report(documents, "doc_id", "text").drop("kept").collect()
    expected = [(i, *p) for (i, _, _), p in zip(rows, plain([t for _, t, _ in rows]), strict=True)]
    order = lambda r: (str(r[0]), r[1:])
    assert sorted(map(tuple, found), key=order) == sorted(expected, key=order)


def test_a_passage_in_many_documents_is_not_left_to_one_task(spark, monkeypatch):
    largest, compare = [], repeated_passages._compare

    def watched(parts):
        largest.append(max([r["count"] for r in parts.groupBy("anchor").count().collect()], default=0))
        return compare(parts)

    monkeypatch.setattr(repeated_passages, "_compare", watched)
    rng = random.Random(11)
    text = lambda n: "".join(rng.choices("abcdé \n", k=n))
    shared = text(260)
    texts = [text(100) + shared + text(100) for _ in range(900)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = passage_report(documents, "doc_id", "text").drop("kept").collect()
    assert sorted(map(tuple, found)) == [(i, *p) for i, p in enumerate(plain(texts))]
    assert largest and max(largest) <= 512


def test_stretches_that_occur_once_are_left_out_early(spark, monkeypatch):
    cut, rows = repeated_passages._cut, []

    def watched(*args):
        found = cut(*args)
        rows.append(found.count())
        return found

    monkeypatch.setattr(repeated_passages, "_cut", watched)
    rng = random.Random(12)
    texts = ["".join(rng.choices("abcdé \n", k=3000)) for _ in range(100)]
    texts.append(texts[0][:400])
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = passage_report(documents, "doc_id", "text").drop("kept").collect()
    assert sorted(map(tuple, found)) == [(i, *p) for i, p in enumerate(plain(texts))]
    assert 0 < sum(rows) < 1000  # of about 4000


def test_key_filter_passes_all_keys_and_few_others(spark):
    rng = random.Random(13)
    keys, others = ([rng.randrange(-(2**63), 2**63) for _ in range(9000)] for _ in range(2))
    table = KeyFilter(spark.createDataFrame([(k,) for k in keys], "k long"), "k")
    assert table.may_hold(np.array(keys)).all() and table.may_hold(np.array(others)).mean() < 0.1
    assert not KeyFilter(spark.createDataFrame([], "k long"), "k").may_hold(np.array(keys)).any()


def test_empty_table(spark):
    assert passage_report(spark.createDataFrame([], "doc_id long, text string"), "doc_id", "text").count() == 0
