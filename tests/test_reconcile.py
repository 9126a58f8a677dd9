"""Precinct spellings find their official name, or none when it is in doubt. All names are made up."""

from ballotlens.operators.reconcile import reconcile_precincts

VOTERS = [
    ("Alpha", "214 - CEDAR HILL"), ("Alpha", "214 - CEDAR HILL"), ("Alpha", "3 - OAK"), ("Alpha", "5 - OAK"),
    ("Alpha", "Elm  Street"), ("Alpha", "ELM STREET"), ("Alpha", None), ("Alpha", "9 - A - B"), ("Beta", "1 - PINE"), (None, "7 - ASH"),
]
LOCALITIES = [
    ("ALPHA COUNTY", "Alpha"), ("alpha county ", "Alpha"), ("ALPHA COUNTY", None),
    ("SPLIT", "Alpha"), ("split", "Beta"), ("EMPTY", None), ("BETA CITY", "Beta"),
]
CASES = [
    ("ALPHA COUNTY", "214 - CEDAR HILL", "Alpha", "214 - CEDAR HILL", "same"),
    ("Alpha County", "214 -  Cedar  Hill ", "Alpha", "214 - CEDAR HILL", "spelling"),
    ("ALPHA COUNTY", "cedar hill", "Alpha", "214 - CEDAR HILL", "name"),
    ("ALPHA COUNTY", "a - b", "Alpha", "9 - A - B", "name"),
    ("ALPHA COUNTY", "Oak", "Alpha", None, "none"),
    ("ALPHA COUNTY", "elm street", "Alpha", None, "none"),
    ("ALPHA COUNTY", "ELM STREET", "Alpha", "ELM STREET", "same"),
    ("ALPHA COUNTY", "1 - PINE", "Alpha", None, "none"),
    ("Beta City", "pine", "Beta", "1 - PINE", "name"),
    ("SPLIT", "214 - CEDAR HILL", None, None, "none"),
    ("EMPTY", "214 - CEDAR HILL", None, None, "none"),
    ("NOWHERE", "7 - ASH", None, None, "none"),
    (None, "7 - ASH", None, None, "none"),
]


def test_every_spelling_is_matched_as_expected(spark):
    ballots = [(place, name) for place, name, *_ in CASES] + [CASES[0][:2], (None, "7 - ASH"), ("ALPHA COUNTY", None)]
    found = reconcile_precincts(
        spark.createDataFrame(ballots, "locality string, precinct string"),
        spark.createDataFrame(VOTERS, "county string, precinct string"),
        spark.createDataFrame(LOCALITIES, "locality string, county string"),
    )
    expected = [(*case, 2 if case[:2] in (CASES[0][:2], CASES[-1][:2]) else 1) for case in CASES]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
