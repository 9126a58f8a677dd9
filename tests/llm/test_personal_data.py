"""Personal data found by pattern and by co-occurrence. All addresses and numbers are made up for the test."""

import hashlib
import random
import re
import time

from ballotlens.llm.personal_data import (
    assigned_keys,
    find_base_spans,
    find_personal_data,
    nearby_terms,
    passes_luhn,
    remove_personal_data,
)

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def plain(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    tests = (
        ("email", EMAIL, lambda m: True),
        ("ip", IP, lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", CARD, lambda m: 13 <= len(digits(m)) <= 19 and passes_luhn(digits(m))),
        ("phone", PHONE, lambda m: 9 <= len(digits(m)) <= 15),
    )
    return [(k, *m.span()) for k, p, ok in tests for m in re.finditer(p, text) if ok(m)]


def test_patterns_match_a_plain_search():
    rng = random.Random(3)
    texts = ["a@b.c@d.e_x@f.g", "@@a@b.c", "0001.2.3.4 1.2.3.4.5.6.7.8", "4111 1111-1111 1111", "+1 (234) 567-890 é"]
    texts += ["".join(rng.choices("ab@.+ 1239-(é", k=rng.randrange(60))) for _ in range(4000)]
    for text in texts:
        assert find_base_spans(text) == plain(text), text
    assert find_base_spans("a" * 200_000 + " x@y.z") == [("email", 200_001, 200_006)]


def test_long_texts_take_linear_time():
    began = time.monotonic()
    assert find_base_spans("7" * 1_000_000) == []
    text = "ask jo@mail.example now " * 50_000
    spans = find_base_spans(text)
    assert len(spans) == 50_000 and len(nearby_terms(text, spans)) >= 100_000
    assert assigned_keys("a" * 500_000 + "=" + "ab-" * 200_000) == []
    assert time.monotonic() - began < 30


def test_keys_of_one_owner(spark):
    """The keys are made up for the test."""
    key = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    words = "amber birch cedar delta ember frost grove haven".split()
    rows = [(i, f'{word} has token = "{key(i)}" here') for i, word in enumerate(words)]
    rows += [(10 + i, f"{word} is at commit: {key(99)} today") for i, word in enumerate(words)]
    rows += [(20, "see https://pages.example/a1b2c3d4e5f6a7b8c9d0"), (21, "mode = pre-averylongplainwordofletters"), (22, None)]
    # Near copies with one key are one piece of evidence.
    rows += [(30 + i, f'oak has token = "{key(50)}" here\n{i}') for i in range(40)]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text").collect()
    texts = dict(rows)
    secrets = {r.doc_id: texts[r.doc_id][s["from"] : s["to"]] for r in found for s in r.spans if s["kind"] == "secret"}
    assert secrets == {**{i: key(i) for i in range(8)}, **{30 + i: key(50) for i in range(40)}}


def test_words_that_give_an_entity_away(spark):
    rng = random.Random(4)
    filler = lambda n: " ".join("".join(rng.choices("aeioubcd", k=4)) for _ in range(n))
    rows = [(i, f"{filler(9)} skipper the {filler(1)} jo@mail.example {filler(9)}", i) for i in range(8)]
    rows += [(i, f"{filler(20)} the {filler(5)}", i) for i in range(8, 200)]
    rows += [(200, None, 0), (None, "call +1 234 567 890", 0), (0, rows[0][1], 0)]
    # Copies are one piece of evidence: their unusual words stay.
    rows += [(300 + i, "quorum zeta me@mail.example", 0) for i in range(9)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, spans long")
    found = find_personal_data(documents, "doc_id", "text").collect()
    assert len(found) == len(rows)
    terms = {(r.doc_id, s["from"]) for r in found for s in r.spans if s["kind"] == "term"}
    assert terms == {(i, rows[i][1].index("skipper")) for i in range(8)}
    clean = remove_personal_data(documents, "doc_id", "text")
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert clean.columns == documents.columns and len(texts) == len(rows) - 1
    assert "[TERM] the" in texts[0] and "[EMAIL]" in texts[0] and texts[None] == "call [PHONE]" and texts[200] is None
    assert texts[300] == "quorum zeta [EMAIL]" and texts[50] == rows[50][1]


def test_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert find_personal_data(documents, "doc_id", "text").count() == 0
    assert remove_personal_data(documents, "doc_id", "text").count() == 0
