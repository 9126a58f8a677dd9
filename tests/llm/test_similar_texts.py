"""The similarity join against a comparison of all pairs. All texts are made up for the test."""

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ballotlens.llm.components import connected_components
from ballotlens.llm.similar_texts import (
    MANY,
    CountTree,
    _group_counts,
    _one_of_each_set,
    _read_counts,
    _signatures,
    common_shingles,
    group_similar,
    keep_one_of_each,
    shingle_sets,
)


def shingles(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain(rows):
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for k, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = group[i], group[k]
                group = [new if g == old else g for g in group]
    least = {}
    for (i, _), g in zip(rows, group, strict=True):
        least[g] = min(i, least.get(g, i))
    return sorted((i, len(s), least[g]) for (i, _), s, g in zip(rows, sets, group, strict=True))


def made_up_rows():
    rng = random.Random(6)
    words = [f"W{i}" if i % 7 == 0 else f"w{i}é" for i in range(400)]
    common = " ".join(rng.choices(words, k=30))
    rows = []
    for _ in range(60):
        base = rng.choices(words, k=rng.choice([3, 6, 20, 60, 200]))
        for _ in range(rng.choice([1, 1, 2, 6, 12])):
            text = list(base)
            for _ in range(rng.randrange(1 + len(base) // 18)):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append(" ".join(text) + (" " + common if rng.random() < 0.4 else ""))
    rows += ["", None, " \n", "one", "ONE", "one two", rows[0], rows[0].upper().replace("É", "é")]
    ids = rng.sample(range(10_000), len(rows))
    return list(zip(ids, rows, strict=True))


def test_groups_match_all_pairs(spark):
    rows = made_up_rows()
    documents = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, set_key int")
    found = group_similar(documents, "doc_id", "text")
    assert sorted(map(tuple, found.collect())) == plain(rows)
    kept = keep_one_of_each(documents.union(documents.limit(5)), "doc_id", "text")
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, _, c in plain(rows)})


def test_repeated_and_patterned_words_stay_apart():
    rng = random.Random(3)
    rows = [" ".join(rng.choices("abcd"[:kinds], k=n)) for kinds in (2, 3, 4) for n in (5, 20, 60, 300) for _ in range(10)]
    swap = str.maketrans("ab", "ba")
    pattern = "a"
    while len(pattern) < 2048:
        pattern += pattern.translate(swap)
    rows.append(f"{pattern} c d e f {pattern.translate(swap)} c d e f")
    found = [len(s) for _, s in shingle_sets(pa.array(rows))]
    assert found == [len(shingles(text)) for text in rows]
    first, second = shingle_sets(pa.array(["a b b b a", "b a b a b"]))
    assert first[1].tolist() != second[1].tolist()


def test_only_near_copies_are_lost(spark):
    text = lambda name, n=40: " ".join(f"{name}{i}" for i in range(n))
    rows = [
        (None, text("a")), (None, text("b")), (None, text("b") + " end"), (None, text("c")), (7, text("c") + " end"),
        (8, text("d")), (8, text("e")), (8, text("e")), (9, text("e") + " end"), (None, None), (None, ""), (None, ""), (3, ""), (3, ""),
    ]
    documents = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, first int")
    kept = [(r.doc_id, "-" if r.text is None else r.text.split(" ")[0]) for r in keep_one_of_each(documents, "doc_id", "text").collect()]
    expected = [(None, "a0"), (None, "b0"), (7, "c0"), (8, "d0"), (8, "e0"), (None, "-"), (None, ""), (None, ""), (3, "")]
    assert sorted(kept, key=str) == sorted(expected, key=str)
    groups = {(r.n_shingles, r.component_id) for r in group_similar(documents, "doc_id", "text").where("doc_id is null").collect()}
    assert groups == {(36, None), (37, None), (36, 7), (0, None)}


def test_group_counts_are_read_back_and_stay_small():
    rng = np.random.default_rng(5)
    for n in (1, 255, 330, 5000):
        hashes = rng.integers(0, 2**63, n, dtype=np.uint64)
        packed = _group_counts(hashes)
        counts = _read_counts(packed)
        assert counts.sum() == n and 8 * len(packed) < n + len(counts) + 8
        assert (counts == np.bincount((hashes >> np.uint64(40)).astype(np.int64) % len(counts), minlength=len(counts))).all()
    assert _read_counts(_group_counts(np.arange(1000, dtype=np.uint64))).tolist() == [MANY] + [0] * 1023


def test_tree_finds_all_pairs_within_the_bound():
    rng = np.random.default_rng(7)
    base = rng.poisson(6, (40, 64))
    points = np.maximum(np.repeat(base, 10, axis=0) + rng.integers(-1, 2, (400, 64)), 0)
    owners = rng.integers(0, 50, 400)
    sizes = points.sum(axis=1)
    tree = CountTree(points, sizes, owners)
    for k in range(0, 400, 7):
        bound = [
            i for i in range(k)
            if owners[i] != owners[k] and 9 * np.minimum(points[i], points[k]).sum() >= 4 * (sizes[i] + sizes[k])
        ]
        assert sorted(tree.partners(k).tolist()) == bound


def test_sets_have_small_numbers_that_compress(spark):
    texts = spark.createDataFrame([((False, i, i), f"a b c d e{i // 2} f g") for i in range(40)], "id struct<no_id:boolean,id:bigint,text_key:bigint>, text string")
    signed = _signatures(texts.coalesce(1), common_shingles(texts.select("text"))).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    assert sorted(r.set_key for r in _one_of_each_set(signed).collect()) == list(range(0, 40, 2))


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 300)] + [(900, 901), (901, 900), (5, 5)], "a long, b long")
    found = dict(map(tuple, connected_components(links).collect()))
    assert found == {**{i: 0 for i in range(301)}, 900: 900, 901: 900}


def test_empty_table(spark):
    assert group_similar(spark.createDataFrame([], "doc_id long, text string"), "doc_id", "text").count() == 0
