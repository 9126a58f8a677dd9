"""Quality measures against a plain reading of the rules, and verdicts on texts made up for the test."""

import random
import re

import pyarrow as pa
import pytest

from ballotlens.llm.quality import judge, keep_good_documents, learn_ratios, measure, quality_report
from ballotlens.llm.words import text_blocks

ODD = [None, "", " \n\t", "a", "a b c d e a b c d e", "x\nx\n\nx\n x", "é#ñ  $$\n|", "a b c d e f " * 40, "one\r\ntwo\r\none\r\n", "\n"]


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    hit = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(hit),
    )


@pytest.mark.parametrize("max_bytes", [1, 64, 1 << 20])
def test_measures_match_a_plain_reading(max_bytes):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices("ab é#\n", k=rng.randrange(120))) for _ in range(300)]
    found = []
    for block in text_blocks(pa.array(texts, pa.string()), max_bytes):
        found += zip(*(v.tolist() for v in measure(block).values()), strict=True)
    assert found == [plain(t) for t in texts]


def test_junk_is_rejected_and_prose_kept(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    good = [" ".join(rng.choices(words, k=60)) + "." for _ in range(200)]
    junk = [" ".join(w + "%%%" for w in rng.choices(words, k=60)) for _ in range(40)]
    rows = [(i, t, "x") for i, t in enumerate(good + junk)] + [(None, None, "x"), (3, good[3], "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score string")
    trusted = spark.createDataFrame([(i,) for i in range(0, 200, 2)], "doc_id long")
    ratios = learn_ratios(documents, trusted, "doc_id", "text")
    report = quality_report(documents, ratios, "doc_id", "text").collect()
    assert len(report) == len(rows)
    assert all(r.kept == (r.doc_id is not None and r.doc_id < 200) for r in report)
    kept = keep_good_documents(documents, ratios, "text")
    assert kept.columns == documents.columns and kept.count() == 201


def test_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    ratios = learn_ratios(documents, documents.select("doc_id"), "doc_id", "text")
    assert not ratios.any()
    assert quality_report(documents, ratios, "doc_id", "text").count() == 0
