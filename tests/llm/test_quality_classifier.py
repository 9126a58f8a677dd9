"""Quality scores on held-out texts, and their features against a plain reading. All texts are made up for the test."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from ballotlens.llm.quality_classifier import FEATURES, document_quality_scores, learn_quality, score_quality, store_features, text_features
from ballotlens.llm.words import text_blocks

WORDS = [a + b + c for a in ("st", "re", "con", "é") for b in ("an", "o", "il") for c in ("", "ter", "s", "tion")]


def made_up_text(rng, good):
    words = rng.choices(WORDS, k=rng.randrange(8, 120))
    if good:
        return " ".join(w + ("." if rng.random() < 0.1 else "") for w in words).capitalize()
    kind = rng.randrange(3)
    if kind == 0:
        return " ".join(w + "$$$" for w in words)
    return " ".join(words).upper() if kind == 1 else "\n".join(words[:3] * 12)


def test_counts_match_a_plain_reading():
    texts = ["", "a", "a a b", "One two.\none TWO 3%\n\nOne two.", None, "x y z x y z x y z x y z é", "\n\n", "b" * 5000]
    rows = np.vstack([text_features(block) for block in text_blocks(pa.array(texts, pa.string()), 40)])
    found = dict(zip(FEATURES, rows.T, strict=True))
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))] if words else []
        lines = text.removesuffix("\n").split("\n") if text else []
        assert math.isclose(found["words"][i], math.log(len(words) + 1))
        assert math.isclose(found["distinct_words"][i], math.log(len(set(words)) + 1))
        assert math.isclose(found["doubled_words"][i], math.log((sum(map(str.__eq__, words, words[1:])) + 1) / (len(words) + 20)))
        assert math.isclose(found["repeated_runs"][i], math.log((len(runs) - len(set(runs)) + 1) / (len(runs) + 20)))
        assert math.isclose(found["lines"][i], math.log((len(lines) + 1) / (len(words) + 10)))
        repeated = sum(n - 1 for n in Counter(lines).values())
        assert math.isclose(found["repeated_lines"][i], math.log((repeated + 1) / (len(lines) + 5)))


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(12)
    rows = [(i, made_up_text(rng, i % 3 > 0), i % 3 > 0) for i in range(900)]
    documents = spark.createDataFrame([(i, t, "x", 1.0) for i, t, _ in rows], "doc_id long, text string, features string, score double")
    features = store_features(documents, "doc_id", "text")
    labels = [(i, int(g)) for i, _, g in rows if i % 5]
    labels += labels[:50] + [(None, 1), (3, None), (3, 7), (5000, 1)]
    model = learn_quality(features, spark.createDataFrame(labels, "doc_id long, quality int"), "doc_id")
    scored = {r.doc_id: r for r in score_quality(features, model, "doc_id").collect()}
    assert len(scored) == 900 and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in scored.values())
    held = [(scored[i].predicted, int(g)) for i, _, g in rows if i % 5 == 0]
    assert sum(a == b for a, b in held) >= 0.97 * len(held)


def test_odd_rows_and_missing_classes(spark):
    rows = [(None, "a b"), (1, None), (1, ""), (2, "c " * 100_000), (2, "c " * 100_000)]
    features = store_features(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text")
    one_class = learn_quality(features, spark.createDataFrame([(1, 1)], "doc_id long, quality int"), "doc_id")
    assert {r.score for r in score_quality(features, one_class, "doc_id").collect()} == {0.5}
    both = learn_quality(features, spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int"), "doc_id")
    scores = score_quality(features, both, "doc_id").collect()
    assert len(scores) == 5 and min(r.score for r in scores if r.doc_id == 1) > 0.5 > max(r.score for r in scores if r.doc_id == 2)
    none = store_features(spark.createDataFrame([], "doc_id long, text string"), "doc_id", "text")
    assert score_quality(none, both, "doc_id").count() == 0
    assert learn_quality(none, spark.createDataFrame([], "doc_id long, quality int"), "doc_id").slope == 1.0


def test_scores_on_the_tables(spark, small_tables, odd_tables):
    for tables in (small_tables, odd_tables):
        found = document_quality_scores(spark, tables)
        assert found.columns == ["doc_id", "held_out", "score", "predicted"]
        assert found.count() == spark.read.parquet(f"{tables}/documents.parquet").count()
        assert found.where("score is null or score < 0 or score > 1").count() == 0
