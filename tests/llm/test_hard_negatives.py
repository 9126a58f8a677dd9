"""Hard negatives against a comparison with every row."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ballotlens.llm import hard_negatives
from ballotlens.llm.hard_negatives import LengthBuckets, mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, id string, rank int"


def plain(rows, is_anchor):
    clean = {}
    for i, label, vector in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            clean[i] = label, [math.floor(256 * float(np.float32(x))) for x in vector]
    score = lambda a, b: sum(x * y for x, y in zip(clean[a][1], clean[b][1]))
    out = []
    for a in filter(is_anchor, clean):
        ranked = sorted((-score(a, b), b) for b in clean if b != a)
        same = [(s, b) for s, b in ranked if clean[b][0] == clean[a][0]]
        for s, positive in same[:5]:
            close = [(t, b) for t, b in ranked if clean[b][0] != clean[a][0] and -50 * s <= -100 * t <= -95 * s]
            out += [(a, positive, k, b, -s, -t) for k, (t, b) in enumerate(close[:3], 1)]
    return sorted(out)


@pytest.mark.parametrize("tile_rows, tile_anchors, bucket_rows", [(16_384, 1_024, 1_024), (60, 7, 16)])
def test_same_rows_as_comparing_all(spark, monkeypatch, tile_rows, tile_anchors, bucket_rows):
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", tile_rows)
    monkeypatch.setattr(hard_negatives, "TILE_ANCHORS", tile_anchors)
    monkeypatch.setattr(hard_negatives, "BUCKET_ROWS", bucket_rows)
    rng = random.Random(13)
    centres = [[rng.gauss(0, 0.2) for _ in range(8)] for _ in range(6)]
    rows = []
    for i in range(300):
        scale = rng.choice([0.1, 1, 1, 3])
        rows.append((i, rng.randrange(4), [scale * (x + rng.gauss(0, 0.05)) for x in centres[i % 6]]))
    rows += [(i + 1000, 1, rows[i][2]) for i in range(40)] + [(2000 + i, 2, [0.0] * 8) for i in range(8)]
    rows += [(None, 1, [1.0] * 8), (3000, None, [1.0] * 8), (3010, 1, None), (3020, 1, [None] * 8), (3030, 1, [float("nan")] * 8), (3040, 2, [float("inf")] * 8)]
    table = spark.createDataFrame([(*r, "x", 0) for r in rows + rows[:20]], SCHEMA)
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    expected = plain(rows, lambda i: i % 10 == 0)
    assert len(expected) > 100
    assert sorted(map(tuple, found.collect())) == expected


def test_ranges_hold_all_partners_and_leave_out_others():
    rng = np.random.default_rng(3)
    vectors = np.floor(rng.normal(0, 60, (3000, 16)) * rng.choice([0.3, 1, 2], (3000, 1)))
    index = LengthBuckets(vectors)
    n_looked_at = 0
    for anchor in vectors[:40]:
        scores = index.vectors @ anchor
        least = np.sort(scores)[-20]
        rows = []
        for bucket in range(len(index.starts)):
            part = index.partners(anchor, bucket, least)
            if part is None:
                break
            rows += part.tolist()
        assert set(np.flatnonzero(scores >= least)) <= set(rows)
        n_looked_at += len(rows)
    assert n_looked_at < 0.5 * 40 * 3000


def test_tables_without_partners(spark):
    for rows in ([], [(0, 1, [1.0], "", 0)], [(0, 1, [1.0, 2.0], "", 0), (1, 2, [1.0], "", 0)]):
        assert mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).count() == 0
