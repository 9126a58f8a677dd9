"""Random small inputs: the Spark reports equal a plain-Python reading of the rules."""

import datetime as dt
import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ballotlens.plans.context import report_context
from ballotlens.schemas import BALLOT_RECORDS, ELECTION_CALENDAR, LOCALITY_MAP, SUMMARY_MEASURES, VOTER_FILE
from ballotlens.sources.tables import Tables

STATUSES = ["Marked", "Pre-Processed", "On Machine", "Unmarked", "Issued", "Deleted", "Not Issued", "marked", None]
TIMES = [None, dt.datetime(2026, 3, 1, 0, 0), dt.datetime(2026, 3, 7, 0, 0), dt.datetime(2026, 3, 7, 9, 30),
         dt.datetime(2026, 3, 9, 12, 0)]
FLOOR = dt.date(2026, 3, 5)
AS_OF = dt.date(2026, 3, 9)
LOADED = dt.datetime(2026, 3, 10, 6, 0)

# Made-up ballots, voters and crosswalk rows drawn from small domains so that ties and repeats are common.
ballot = st.tuples(
    st.sampled_from([1, 2, 3, 4, 5, None]),
    st.sampled_from(["A", "B", None]),
    st.sampled_from(STATUSES),
    st.sampled_from(TIMES),
    st.sampled_from(["True", "False", "true", None]),
    st.sampled_from(["L1", "L2", "L3", None]),
    st.sampled_from(["P1", "P2", None]),
)
voter = st.tuples(
    st.sampled_from([1, 2, 3, 4, 6]),
    st.sampled_from([11, 12, None]),
    st.sampled_from(["C1", "C2", None]),
    st.sampled_from(["P1", "P3", None]),
    st.sampled_from(["sd", "lr", "nd", "U", "I", "SD", "", None]),
    st.sampled_from([None, float("nan"), 12.5, 50.0, 49.9, 80.0]),
)
locality = st.tuples(st.sampled_from(["L1", "L2", "L4"]), st.sampled_from(["C1", "C3", None]))


def _rank(status):
    order = ["Marked", "Pre-Processed", "On Machine", "Unmarked"]
    return order.index(status) + 1 if status in order else 5


def _party(code, score):
    score = None if score is None or (isinstance(score, float) and math.isnan(score)) else score
    if code in ("sd", "ld"):
        return "Dem"
    if code in ("sr", "lr"):
        return "Rep"
    if code in ("nd", "U", "I") and score is not None:
        return "Dem" if score >= 50 else "Rep"
    return "Unknown"


def _desc_key(value):
    # Sort key for "descending, NULLs last" on a comparable value.
    return (value is None, _Reverse(value) if value is not None else 0)


class _Reverse:
    def __init__(self, value):
        self.value = value

    def __lt__(self, other):
        return self.value > other.value

    def __eq__(self, other):
        return self.value == other.value


def _asc_key(value):
    return (value is None, value if value is not None else "")


def brute_force(ballots, voters, localities):
    latest = {}
    for b in ballots:
        if b[1] is not None:
            cur = latest.get(b[1], "missing")
            if cur == "missing" or (b[3] is not None and (cur is None or b[3] > cur)):
                latest[b[1]] = b[3] if cur == "missing" or b[3] is not None else cur
    election = sorted(latest, key=lambda e: (latest[e] is None, _Reverse(latest[e]) if latest[e] else 0, e))[0]
    live = [b for b in ballots if b[1] == election and b[2] is not None and b[2] not in ("Deleted", "Not Issued")]
    groups = {}
    for b in live:
        groups.setdefault(b[0], []).append(b)
    winners = [
        min(g, key=lambda b: (_rank(b[2]), _desc_key(b[3]), _desc_key(b[4]), _asc_key(b[5]), _asc_key(b[6]), _asc_key(b[2])))
        for g in groups.values()
    ]
    rows = []
    for w in winners:
        matches = [v for v in voters if w[0] is not None and v[0] == w[0]] or [None]
        for v in matches:
            cross = [c for c in localities if w[5] is not None and c[0] == w[5]] or [None]
            for c in cross:
                county = v[2] if v is not None and v[2] is not None else (c[1] if c is not None else None)
                precinct = v[3] if v is not None and v[3] is not None else w[6]
                rows.append((w, v, county, precinct))
    precincts = {}
    daily = Counter()
    for w, v, county, precinct in rows:
        p = _party(v[4], v[5]) if v is not None else "Unknown"
        ch = "InPerson" if w[2] == "On Machine" else ("Mail" if w[2] in ("Marked", "Pre-Processed") else None)
        voted = w[3] is not None and ch is not None
        out = w[3] is None and w[4] == "True"
        m = precincts.setdefault((county, precinct), Counter())
        m["TotalMatchedVoters"] += v is not None and v[1] is not None
        m[f"{p}VotedCount"] += voted
        m["InPersonCount"] += ch == "InPerson"
        m["MailCount"] += ch == "Mail"
        for c in ("InPerson", "Mail"):
            for q in ("Dem", "Rep"):
                m[f"{c}{q}"] += ch == c and p == q
        m[f"{p}OutCount"] += out
        m["VotedCount"] += voted
        m["OutCount"] += out
    for w in winners:
        ch = "InPerson" if w[2] == "On Machine" else ("Mail" if w[2] in ("Marked", "Pre-Processed") else None)
        if w[3] is not None and ch is not None and w[3].date() < AS_OF:
            for v in [v for v in voters if w[0] is not None and v[0] == w[0]] or [None]:
                daily[max(w[3].date(), FLOOR)] += 1
    table = {k: tuple(m[x] for x in SUMMARY_MEASURES) for k, m in precincts.items()}
    return election, table, dict(daily)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(ballot, min_size=1, max_size=14),
    st.lists(voter, max_size=7),
    st.lists(locality, max_size=4),
)
def test_reports_equal_brute_force(spark, ballots, voters, localities):
    if all(b[1] is None for b in ballots):
        return
    tables = Tables(
        ballots=spark.createDataFrame([(*b, LOADED) for b in ballots], BALLOT_RECORDS),
        voters=spark.createDataFrame([(*v, LOADED) for v in voters], VOTER_FILE),
        localities=spark.createDataFrame(localities, LOCALITY_MAP),
        calendar=spark.createDataFrame([("A", dt.date(2026, 3, 20), FLOOR)], ELECTION_CALENDAR),
    )
    election, expected, expected_daily = brute_force(ballots, voters, localities)
    ctx = report_context(tables, None, AS_OF, FLOOR)
    assert ctx.election == election
    got = {(r.CountyName, r.PrecinctName): tuple(r[m] for m in SUMMARY_MEASURES) for r in ctx.precincts.collect()}
    assert got == expected
    assert {r.ReturnDate: r.TotalReturned for r in ctx.daily().collect()} == expected_daily
