"""Ranked search against a plain reading of its formula, and the sharing plan against sums. All texts are made up for the test."""

import math
import random
import re
from collections import Counter

import numpy as np

from ballotlens.llm import lexical_search
from ballotlens.llm.lexical_search import SharingPlan, benchmark_search, search_documents


def terms_of(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]


def plain(documents, items, top=20):
    bags = [(i, terms_of(t)) for i, t in documents if i is not None]
    bags = [(i, len(t), Counter(t)) for i, t in bags if t]
    total = sum(n for _, n, _ in bags)
    held = Counter(t for _, _, bag in bags for t in bag)
    out = []
    for item, text in items:
        scores = []
        for i, n, bag in bags:
            m = 75 + 25 * n * len(bags) // total
            score = 0
            for t in terms_of(text):
                w = math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * held[t] + 1)))
                score += w * (10**9 * bag[t] // (1000 * bag[t] + 12 * m))
            if score > 0:
                scores.append((-score, i))
        out += [(item, k, i, -s) for k, (s, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=str)


def test_ranks_match_the_formula(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BATCH_BYTES", 1500)
    monkeypatch.setattr(lexical_search, "BLOCK_CELLS", 1 << 12)
    rng = random.Random(11)
    words = [f"{a}{b}" for a in ("The", "of", "é", "9", "Zq", "İ", "ß") for b in ("", "x", "yy", "ING", "7")]
    text = lambda n: " ".join(rng.choices(words, weights=[1 / (k + 1) for k in range(len(words))], k=n)) + rng.choice(["", ".", "-the_of"])
    documents = [(i, text(rng.choice([1, 5, 40, 300]))) for i in rng.sample(range(10**6), 250)]
    documents += [(i + 10**7, t) for i, t in documents[:60]] + [(5, None), (6, ""), (7, " ;"), (None, "the of"), (8, "nothing shared")]
    documents += documents[:3]
    items = [(f"i{k}", text(rng.choice([1, 8, 30]))) for k in range(60)] + [("none", None), ("odd", "... "), ("new", "unheard"), ("twice", "the the the of")]
    found = search_documents(
        spark.createDataFrame([(*d, 1, "x") for d in documents], "doc_id long, text string, rank int, item string"),
        spark.createDataFrame(items, "item_id string, text string"), "item_id", "doc_id", "text",
    )
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == plain(documents, items)


def test_shared_terms_are_added_once():
    rng = np.random.default_rng(4)
    common = [3, 7, 9, 11, 2]
    items = [common + rng.integers(0, 40, rng.integers(0, 9)).tolist() for _ in range(50)] + [[], [5, 5, 5, 5], [5, 5, 5]]
    plan = SharingPlan.of(items, 40)
    parts = rng.integers(0, 1000, (40, 6))
    expected = np.array([parts[terms].sum(axis=0) if terms else np.zeros(6) for terms in items])
    assert (plan.add_up(parts) == expected).all()
    additions = len(plan.left) + plan.n_nodes - 40
    assert additions < 0.6 * sum(map(len, items))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "id long, text string")
    some = spark.createDataFrame([(1, "a b")], "id long, text string")
    for documents, items in ((none, some), (some, none), (none, none)):
        assert search_documents(documents, items.toDF("item_id", "text"), "item_id", "id", "text").count() == 0


def test_every_benchmark_item_is_ranked(spark, small_tables, odd_tables):
    for tables in (small_tables, odd_tables):
        documents = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]
        items = [tuple(r) for r in spark.read.parquet(f"{tables}/benchmark.parquet").select("item_id", "text").limit(3).collect()]
        found = benchmark_search(spark, tables).where(f"item_id in ({', '.join(str(i) for i, _ in items)})")
        assert sorted(map(tuple, found.collect()), key=str) == plain(documents, items)
