"""Small precincts are merged as a plain reading of the rule says, on random tables made up for the test."""

import random
from collections import Counter

import pytest

from ballotlens.operators.disclosure import safe_counties, safe_precincts
from ballotlens.operators.summaries import statewide_summary
from ballotlens.plans import jobs
from ballotlens.schemas import SUMMARY_MEASURES

SCHEMA = "CountyName string, PrecinctName string, " + ", ".join(f"{m} long" for m in SUMMARY_MEASURES)


def to_merge(sizes, least):
    """Names of the groups to merge, from {name: size}."""
    if all(n >= least for n in sizes.values()):
        return set()
    order = sorted(sizes, key=lambda k: (sizes[k], k is not None, k or ""))
    for k in range(1, len(order) + 1):
        if sum(sizes[x] for x in order[:k]) >= least and all(sizes[x] >= least for x in order[k:]):
            return set(order[:k])
    return set(order)


def plain(rows, least):
    counties = Counter()
    for r in rows:
        counties[r[0]] += r[2]
    far = to_merge(counties, least)
    out = {}
    for county in counties:
        inside = {r[1]: r[2] for r in rows if r[0] == county}
        near = to_merge(inside, least)
        for r in (r for r in rows if r[0] == county):
            key = ("OTHER", "OTHER", 1) if county in far else (county, "OTHER", 2) if r[1] in near else (county, r[1], 3)
            held = out.setdefault(key, [0] * (1 + len(SUMMARY_MEASURES)))
            out[key] = [a + b for a, b in zip(held, [1, *r[2:]], strict=True)]
    return Counter((*key[:2], *values) for key, values in out.items())


@pytest.mark.parametrize("seed", range(4))
def test_merged_rows_follow_the_rule(spark, seed):
    rng = random.Random(seed)
    counties = [None, "OTHER", "A", "a", "É", "B"][: rng.randrange(1, 7)]
    rows = [
        (c, p, rng.choice([0, 1, 3, 9, 10, 25]), *(rng.randrange(9) for _ in SUMMARY_MEASURES[1:]))
        for c in counties
        for p in rng.sample([None, "OTHER", "1", "2", "3", "4"], rng.randrange(1, 6))
    ]
    table = spark.createDataFrame(rows, SCHEMA)
    safe = safe_precincts(table, 10).persist()
    found = safe.drop("merged_county", "merged").collect()
    assert Counter(map(tuple, found)) == plain(rows, 10)
    assert all(r.TotalMatchedVoters >= 10 for r in found) or sum(r[2] for r in rows) < 10
    state = statewide_summary(table).first()
    for totals in (found, safe_counties(safe).collect()):
        assert all(sum(r[m] for r in totals) == state[m] for m in SUMMARY_MEASURES)
        assert sum(r.merged_rows for r in totals) == len(rows)


def test_empty_summary(spark):
    assert safe_precincts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_published_rows_cover_enough_voters(spark, small_tables, scratch):
    rows = jobs.publish_safe_precincts(spark, small_tables, min_voters=25, out_dir=scratch)
    assert rows.agg({"TotalMatchedVoters": "min"}).first()[0] >= 25
    assert spark.read.text(f"{scratch}/counties").count() > 2
