"""Benchmark text in documents against a search of every window. All texts are made up for the test."""

import random
import re

from ballotlens.llm import decontamination
from ballotlens.llm.decontamination import drop_contaminated, find_benchmark_text


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain(text, items):
    doc, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        size = min(13, len(item))
        windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
        for i in range(len(doc) - size + 1):
            if tuple(doc[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add("" if item_id is None else str(item_id))
    return len(doc), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(doc)


def test_every_window_is_found(spark):
    rng = random.Random(5)
    vocabulary = ["the", "of", "É", "é", "Éa", "x1", "zeta", "quo", "The", "mu", "nu", "K"]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, text(rng.choice([1, 2, 5, 13, 14, 30]))) for i in range(14)]
    items += [(3, "second text of an item"), (None, "no id here"), (90, None), (91, "--"), (2, items[2][1])]
    rows = [(i, text(rng.randrange(40))) for i in range(60)]
    for i in range(60, 160):
        item = rng.choice(items)[1] or ""
        cut = rng.randrange(3)
        rows.append((i, f"{text(rng.randrange(30))}, {' '.join(item.split(' ')[cut:])}! {text(rng.randrange(300))}"))
    rows += [(200, None), (201, ""), (None, items[5][1]), (60, rows[60][1]), (60, "another text, same id"), (202, items[0][1].upper())]
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(*r, 1) for r in items], "item_id long, text string, doc_id int")
    found = find_benchmark_text(documents, benchmark).collect()
    order = lambda r: (str(r[0]), r[1:])
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in found), key=order) == sorted(
        ((i, *plain(t, items)) for i, t in rows), key=order
    )
    kept = drop_contaminated(documents, benchmark)
    assert kept.columns == documents.columns
    assert kept.count() == sum(not plain(t, items)[-1] for _, t in rows)


def test_the_end_of_an_item_is_no_hit(spark):
    item = [f"w{i}" for i in range(20)] + ["42"]
    # Two documents have the other words in another order, so 42 is the rarest word of the last window.
    rows = [(1, "42"), (2, " ".join(item[-13:])), (3, " ".join(item[-2::-1])), (4, " ".join(item[-2::-1]))]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = find_benchmark_text(documents, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r.contaminated) for r in found) == [(1, 1, 0, False), (2, 13, 13, True), (3, 20, 0, False), (4, 20, 0, False)]


def test_letters_beyond_ascii_keep_their_case_and_match(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_ANCHORS", 1)
    texts = ["so ΟΔΟΣ.ΑΒΓ end", "οδοσ αβγ", "ΟΔΟΣ ΑΒΓ", "İI K k", "i̇i k k"]
    items = [(1, "ΟΔΟΣ.ΑΒΓ"), (2, "İi K"), (3, "K k")]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_benchmark_text(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in found) == [(i, *plain(t, items)) for i, t in enumerate(texts)]
    assert next(r.n_hit for r in found if r.doc_id == 0) == 2


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r)[2:] for r in find_benchmark_text(documents, benchmark).collect()] == [(2, 0, [], False)]
    assert find_benchmark_text(documents.limit(0), documents.toDF("item_id", "text")).count() == 0
