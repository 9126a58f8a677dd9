"""Who returns ballots: past participation of listed voters, and how likely each is to return one."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotlens.functions import is_returned, is_void
from ballotlens.operators.election import ACTIVE_ELECTION_CTE
from ballotlens.operators.resolve import VOTERS_CTE, dedupe_ballots, voter_rows
from ballotlens.operators.voters import current_voter_file
from ballotlens.rules import DEFAULT_RULES, Rules
from ballotlens.session import bounded_broadcast, ensure_checkpoint_dir


def past_elections(calendar: DataFrame, election: str) -> list[str]:
    """Elections held before this one, the latest first (ties: smallest name); none if it is not in the calendar."""
    days = calendar.filter(F.col("election") == F.lit(election)).select(F.col("election_day").alias("_day")).limit(1)
    past = calendar.join(F.broadcast(days), F.col("election_day") < F.col("_day"))
    rows = past.groupBy("election").agg(F.max("election_day").alias("day")).orderBy(F.desc("day"), "election")
    return [r["election"] for r in rows.collect()]  # one row per election ever held


def returned_elections(ballots: DataFrame, elections: list[str], rules: Rules = DEFAULT_RULES) -> DataFrame:
    """(voter_id, election) where the voter's winning record is a returned ballot. Elections match exactly."""
    live = ballots.filter(F.col("election").isin(*elections) & ~is_void("status", rules) & F.col("voter_id").isNotNull())
    resolved = dedupe_ballots(live, rules, keys=("voter_id", "election"))
    return resolved.filter(is_returned("receipt_ts", "status", rules)).select("voter_id", "election")


def turnout_by_vote_history(
    ballots: DataFrame, voters: DataFrame, calendar: DataFrame, election: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Listed voters per county, party and number of past elections in which they returned a ballot.

    ``returned`` counts those who have returned one in ``election``. Repeated voter rows all count.
    """
    returned = returned_elections(ballots, [election, *past_elections(calendar, election)], rules)
    now = F.col("election") == F.lit(election)
    per_voter = returned.groupBy("voter_id").agg(F.count_if(~now).alias("past"), F.count_if(now).alias("now"))
    rows = voter_rows(voters, rules).select("voter_id", "county", "party").join(per_voter, "voter_id", "left")
    groups = rows.groupBy("county", "party", F.coalesce("past", F.lit(0)).cast("int").alias("past_returns"))
    counts = groups.agg(F.count(F.lit(1)).alias("voters"), F.count_if(F.col("now") > 0).alias("returned"))
    return counts.withColumn("rate", F.col("returned") / F.col("voters"))


# What a voter's likelihood is learned from, in the order in which effects are added.
FACTORS = ("returned_last", "party", "score", "county", "precinct")
HELD_OUT = 5


@dataclass
class PropensityModel:
    """The overall share of returned ballots, and what each value of each factor adds to it."""

    share: float
    effects: dict[str, DataFrame]
    error: DataFrame

    def probability(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``probability``; values without an effect add nothing."""
        total = F.lit(self.share)
        for factor, effect in self.effects.items():
            rows = rows.join(bounded_broadcast(effect), factor, "left")
            total = total + F.coalesce(f"_{factor}", F.lit(0.0))
        chance = F.greatest(F.lit(0.0), F.least(F.lit(1.0), total))
        return rows.withColumn("probability", chance).drop(*[f"_{factor}" for factor in self.effects])


def voter_factors(voters: DataFrame, returned_last: DataFrame) -> DataFrame:
    """One row per voter id with its FACTORS as text; a missing value is a value of its own."""
    text = lambda *columns: F.to_json(F.array(*[F.col(c).cast("string") for c in columns]))
    last = returned_last.select("voter_id", F.lit(True).alias("_last")).distinct()
    rows = current_voter_file(voters).withColumn("_band", F.floor(F.col("support_score") / 10))
    return rows.join(last, "voter_id", "left").select(
        "voter_id",
        F.coalesce("_last", F.lit(False)).cast("string").alias("returned_last"),
        text("party_code").alias("party"),
        text("_band").alias("score"),
        text("county").alias("county"),
        text("county", "precinct").alias("precinct"),
    )


def _effect(cells: DataFrame, factor: str, noise: float) -> DataFrame:
    """What each value of a factor adds to the estimate so far, pulled towards zero.

    The pull comes from the data: if values differ no more than chance would make them, nothing is added.
    """
    groups = cells.groupBy(factor).agg(
        F.sum("n").alias("_n"), F.sum(F.col("returned") - F.col("n") * F.col("_estimate")).alias("_rest")
    )
    spread = groups.agg(
        F.sum(F.col("_rest") ** 2 / F.col("_n")).alias("all"), F.count(F.lit(1)).alias("g"), F.sum("_n").alias("n")
    ).first()
    between = max(0.0, ((spread["all"] or 0.0) - spread["g"] * noise) / (spread["n"] or 1))
    pull = noise / between if between > 0 else None
    value = F.lit(0.0) if pull is None else F.col("_rest") / (F.col("_n") + F.lit(pull))
    return groups.select(factor, value.alias(f"_{factor}"))


def learn_propensity(factors: DataFrame, returned: DataFrame, seed: int = 17) -> PropensityModel:
    """Learn from ``factors`` who is in ``returned`` (voter_id); a random fifth of the voters is held out.

    Voters are counted once per combination of factors; the effects come from those
    counts, one factor after the other. ``error`` has the mean squared error on the
    held-out voters (``model_error``) and that of guessing the overall share for all
    (``constant_error``).
    """
    ensure_checkpoint_dir(factors.sparkSession)
    held: Column = F.pmod(F.xxhash64("voter_id", F.lit(seed)), F.lit(HELD_OUT)) == 0
    marked = factors.join(returned.select("voter_id", F.lit(1).alias("_back")).distinct(), "voter_id", "left")
    counts = marked.groupBy(*FACTORS, held.alias("held_out")).agg(
        F.count(F.lit(1)).alias("n"), F.count("_back").alias("returned")
    )
    counts = counts.checkpoint(eager=True)
    cells = counts.filter(~F.col("held_out"))
    total = cells.agg(F.sum("returned").alias("returned"), F.sum("n").alias("n")).first()
    share = total["returned"] / total["n"] if total["n"] else 0.0
    cells, effects = cells.withColumn("_estimate", F.lit(share)), {}
    for factor in FACTORS:
        effects[factor] = _effect(cells, factor, share * (1 - share)).checkpoint(eager=True)
        added = F.col("_estimate") + F.coalesce(f"_{factor}", F.lit(0.0))
        cells = cells.join(bounded_broadcast(effects[factor]), factor, "left").withColumn("_estimate", added).drop(f"_{factor}")
    model = PropensityModel(share, effects, counts)
    tested = model.probability(counts.filter("held_out"))
    error = lambda p: F.sum(F.col("returned") * (1 - p) ** 2 + (F.col("n") - F.col("returned")) * p**2) / F.sum("n")
    model.error = tested.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("voters"),
        error(F.col("probability")).alias("model_error"),
        error(F.lit(share)).alias("constant_error"),
    )
    return model


def turnout_propensity(
    ballots: DataFrame, voters: DataFrame, calendar: DataFrame, election: str, rules: Rules = DEFAULT_RULES, seed: int = 17
) -> tuple[DataFrame, DataFrame]:
    """(voter_id, probability) of voters who have not returned a ballot in ``election``, and the held-out error.

    Learned from the last election before it. A voter's history is whether they
    returned a ballot in the election just before the one in question, so learning
    never sees the ballots that it predicts. Fails if no election was held before.
    """
    past = past_elections(calendar, election)
    if not past:
        raise ValueError(f"no election in the calendar was held before {election!r}")
    returned = returned_elections(ballots, [election, *past[:2]], rules)
    by = lambda names: returned.filter(F.col("election").isin(*names))
    model = learn_propensity(voter_factors(voters, by(past[1:2])), by(past[:1]), seed)
    waiting = voter_factors(voters, by(past[:1])).join(by([election]), "voter_id", "left_anti")
    return model.probability(waiting).select("voter_id", "probability"), model.error


# Reference SQL (DuckDB dialect).
TURNOUT_BY_VOTE_HISTORY_SQL = (
    "WITH"
    + ACTIVE_ELECTION_CTE
    + ","
    + VOTERS_CTE
    + """,
counted AS (
    SELECT election, election = (SELECT election FROM active) AS now FROM election_calendar
    WHERE election_day < (SELECT min(election_day) FROM election_calendar JOIN active USING (election))
    UNION SELECT election, true FROM active
),
winners AS (
    SELECT voter_id, now, receipt_ts IS NOT NULL AND status IN ('Marked', 'Pre-Processed', 'On Machine') AS back
    FROM ballot_records JOIN counted USING (election)
    WHERE status IS NOT NULL AND status NOT IN ('Deleted', 'Not Issued')
    QUALIFY row_number() OVER (
        PARTITION BY election, voter_id
        ORDER BY CASE status WHEN 'Marked' THEN 1 WHEN 'Pre-Processed' THEN 2
                             WHEN 'On Machine' THEN 3 WHEN 'Unmarked' THEN 4 ELSE 5 END,
                 receipt_ts DESC NULLS LAST, ongoing DESC NULLS LAST,
                 locality ASC NULLS LAST, precinct ASC NULLS LAST, status ASC NULLS LAST) = 1
),
histories AS (
    SELECT voter_id, count(*) FILTER (WHERE back AND NOT now) AS past, bool_or(back AND now) AS now
    FROM winners GROUP BY voter_id
)
SELECT v.county, v.party, CAST(coalesce(h.past, 0) AS INTEGER) AS past_returns, count(*) AS voters,
       count(*) FILTER (WHERE h.now) AS returned, count(*) FILTER (WHERE h.now) / count(*) AS rate
FROM voters_party v LEFT JOIN histories h ON v.voter_id = h.voter_id
GROUP BY 1, 2, 3"""
)
