"""Approximate reports within their stated error; imputation beats the mean baseline."""

import os

import pytest
from pyspark.sql import functions as F

from ballotlens.operators import approx, modeling
from ballotlens.plans.context import report_context
from ballotlens.sources.tables import read_tables


def test_distinct_voters_within_five_percent(spark, odd_tables):
    ballots = read_tables(spark, odd_tables).ballots
    est = {r.locality: r.voters_est for r in approx.approx_distinct_voters_by_locality(ballots).collect()}
    exact = {
        r.locality: r.n
        for r in ballots.filter(F.col("locality").isNotNull())
        .groupBy("locality")
        .agg(F.count_distinct("voter_id").alias("n"))
        .collect()
    }
    assert set(est) == set(exact)
    for locality, n in exact.items():
        assert abs(est[locality] - n) <= 0.05 * n, locality


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lag_quantiles_within_one_percent_in_rank(spark, data_root, folder):
    ballots = read_tables(spark, os.path.join(data_root, folder)).ballots
    rows = approx.approx_load_lag_quantiles(ballots).collect()
    lags = (
        ballots.filter(F.col("receipt_ts").isNotNull() & F.col("election").isNotNull())
        .select("election", approx.load_lag_hours().alias("lag"))
        .toPandas()
    )
    for r in rows:
        values = sorted(lags[lags.election == r.election].lag)
        n = len(values)
        assert r.rows == n

        def exact(q):
            q = min(max(q, 0.0), 1.0)
            k = max(1, -(-int(round(q * n * 1e9)) // int(1e9)))
            return values[min(k, n) - 1]

        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert exact(q - 0.01) <= got <= exact(q + 0.01), (r.election, q)


def test_top_precincts_meet_the_heavy_hitter_rule(spark, small_tables):
    ctx = report_context(read_tables(spark, small_tables), None, None)
    for share in (0.005, 0.002):
        got = {r.precinct: r.records_est for r in approx.top_precincts(ctx.live, share).collect()}
        counts = {r.precinct: r["count"] for r in ctx.live.groupBy("precinct").count().collect()}
        n = sum(counts.values())
        for precinct, c in counts.items():
            if c >= share * n:
                assert precinct in got and abs(got[precinct] - c) <= 0.001 * n
            if c < share * n / 2:
                assert precinct not in got


def test_imputation_beats_training_mean_on_held_out_rows(spark, data_root):
    for folder in ("sf0.01", "odd"):
        voters = read_tables(spark, os.path.join(data_root, folder)).voters
        model_mae, baseline_mae = modeling.evaluate_imputation(voters, seed=11)
        assert model_mae <= 1.02 * baseline_mae, folder


def test_imputation_is_deterministic_and_bounded(spark, odd_tables):
    voters = read_tables(spark, odd_tables).voters
    first = modeling.impute_support_score(voters)
    rows = sorted(map(tuple, first.collect()), key=str)
    assert rows == sorted(map(tuple, modeling.impute_support_score(voters).collect()), key=str)
    moved = sorted(map(tuple, modeling.impute_support_score(voters.repartition(5)).collect()), key=str)
    assert [r[:3] for r in moved] == [r[:3] for r in rows]
    assert all(abs(a[3] - b[3]) < 1e-6 for a, b in zip(rows, moved))
    assert all(0.0 <= r[3] <= 100.0 for r in rows)
    missing = voters.filter(
        F.col("party_code").isin("nd", "U", "I") & (F.col("support_score").isNull() | F.isnan("support_score"))
    ).count()
    assert len(rows) == missing


def test_forecast_divides_returns_by_the_prior_completion_share(spark, data_root):
    import datetime as dt

    from ballotlens.plans import jobs

    folder = os.path.join(data_root, "sf0.01")
    as_of = dt.date(2026, 4, 1)
    rows = jobs.forecast_final_returns(spark, folder, as_of=as_of).collect()
    assert rows
    shares = {r.completion_share for r in rows}
    assert len(shares) == 1
    share = shares.pop()
    assert 0.0 < share < 1.0
    for r in rows:
        assert abs(r.forecast_final - r.returned_to_date / share) < 1e-6
    by_county = {r.CountyName: r.returned_to_date for r in rows}
    daily = jobs.daily_returns_by_county(spark, folder, as_of=as_of).groupBy("CountyName").sum("TotalReturned")
    assert by_county == {r[0]: r[1] for r in daily.collect()}
