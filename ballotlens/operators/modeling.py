"""Model-based reports: support-score imputation and final-return forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotlens.functions import score_or_null
from ballotlens.rules import DEFAULT_RULES, Rules
from ballotlens.session import bounded_broadcast

def _level(train: DataFrame, keys: list[str]) -> DataFrame:
    return train.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg("support_score").alias("_mean"),
        F.var_pop("support_score").alias("_var"),
    )


def shrinkage_strength(groups: DataFrame, grand_mean: float) -> float | None:
    """Pseudo-count k of empirical-Bayes shrinkage, by the method of moments.

    Compares the spread of group means with what the within-group noise alone
    would give. Returns None when the groups show no real difference, in
    which case the level adds nothing to the prediction.
    """
    row = groups.agg(
        F.sum("_n").alias("n"),
        F.count(F.lit(1)).alias("g"),
        F.sum(F.col("_n") * F.col("_var")).alias("within"),
        F.sum(F.col("_n") * (F.col("_mean") - F.lit(grand_mean)) ** 2).alias("between"),
        F.sum(F.col("_n") * F.col("_n")).alias("n2"),
    ).first()
    n, g = row["n"] or 0, row["g"] or 0
    if n <= g or g < 2:
        return None
    sigma2 = row["within"] / (n - g)
    tau2 = (row["between"] - (g - 1) * sigma2) / (n - row["n2"] / n)
    if tau2 <= 0:
        return None
    return sigma2 / tau2


def _estimate(prior: F.Column, k: float | None) -> F.Column:
    if k is None:
        return prior
    n = F.col("_n")
    return prior + n / (n + F.lit(k)) * (F.col("_mean") - prior)


def fit_score_model(train: DataFrame) -> dict:
    """Shrunken mean scores per county, per (county, precinct) and per party code.

    Each level is one grouped aggregation plus a few scalar statistics.
    Groups are pulled toward the level above (precinct to county, county to
    statewide) as strongly as the data's between-group spread warrants, so
    the model never chases noise.
    """
    overall = train.agg(F.avg("support_score")).first()[0]
    overall = 50.0 if overall is None else float(overall)
    g = F.lit(overall)
    per_county = _level(train, ["county"])
    county = per_county.select("county", _estimate(g, shrinkage_strength(per_county, overall)).alias("_county_est"))
    per_precinct = _level(train, ["county", "precinct"])
    k_precinct = shrinkage_strength(per_precinct, overall)
    parent = county.withColumnRenamed("county", "_parent")
    precinct = per_precinct.join(parent, per_precinct["county"].eqNullSafe(parent["_parent"]), "left").select(
        "county", "precinct", _estimate(F.coalesce(F.col("_county_est"), g), k_precinct).alias("_precinct_est")
    )
    per_code = _level(train, ["party_code"])
    code = per_code.select(
        "party_code", (_estimate(g, shrinkage_strength(per_code, overall)) - g).alias("_code_effect")
    )
    return {"overall": overall, "county": county, "precinct": precinct, "code": code}


def predict_scores(rows: DataFrame, model: dict) -> DataFrame:
    """Add ``predicted_score`` in [0, 100].

    The precinct estimate (else the county's, else the statewide mean) plus
    the party-code effect. Model tables are keyed by geography and code,
    bounded by the number of places, and broadcast after a size check.
    """
    county = bounded_broadcast(model["county"].withColumnRenamed("county", "_c"))
    precinct = bounded_broadcast(
        model["precinct"].withColumnRenamed("county", "_pc").withColumnRenamed("precinct", "_pp")
    )
    code = bounded_broadcast(model["code"].withColumnRenamed("party_code", "_code"))
    joined = (
        rows.join(county, rows["county"].eqNullSafe(county["_c"]), "left")
        .join(
            precinct,
            rows["county"].eqNullSafe(precinct["_pc"]) & rows["precinct"].eqNullSafe(precinct["_pp"]),
            "left",
        )
        .join(code, rows["party_code"] == code["_code"], "left")
    )
    base = F.coalesce(F.col("_precinct_est"), F.col("_county_est"), F.lit(model["overall"]))
    pred = base + F.coalesce(F.col("_code_effect"), F.lit(0.0))
    # Rounded so that summation order across partitions cannot show in the output.
    clipped = F.round(F.least(F.greatest(pred, F.lit(0.0)), F.lit(100.0)), 6)
    return joined.select(*rows.columns, clipped.alias("predicted_score"))


def _scored_codes(voters: DataFrame, rules: Rules) -> DataFrame:
    return voters.filter(F.col("party_code").isin(*rules.scored_codes)).withColumn(
        "support_score", score_or_null("support_score")
    )


def impute_support_score(voters: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Predicted scores for score-decided voter rows whose score is NULL or NaN."""
    scored = _scored_codes(voters, rules)
    train = scored.filter(F.col("support_score").isNotNull())
    targets = scored.filter(F.col("support_score").isNull()).select(
        "voter_id", "voter_file_id", "county", "precinct", "party_code"
    )
    out = predict_scores(targets, fit_score_model(train))
    return out.select("voter_id", "voter_file_id", "party_code", "predicted_score")


def holdout_split(df: DataFrame, seed: int, folds: int = 5) -> tuple[DataFrame, DataFrame]:
    """Deterministic (train, held-out) split by a hash of the row and the seed."""
    h = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns], F.lit(seed)), F.lit(folds))
    tagged = df.withColumn("_fold", h)
    return tagged.filter("_fold <> 0").drop("_fold"), tagged.filter("_fold = 0").drop("_fold")


def evaluate_imputation(voters: DataFrame, seed: int = 7, rules: Rules = DEFAULT_RULES) -> tuple[float, float]:
    """(model MAE, training-mean MAE) on a held-out fifth of the scored rows."""
    scored = _scored_codes(voters, rules).filter(F.col("support_score").isNotNull())
    columns = ["voter_id", "voter_file_id", "county", "precinct", "party_code", "support_score"]
    train, test = holdout_split(scored.select(*columns), seed)
    pred = predict_scores(test, fit_score_model(train))
    mean = train.agg(F.avg("support_score")).first()[0]
    row = pred.agg(
        F.avg(F.abs(F.col("predicted_score") - F.col("support_score"))).alias("model"),
        F.avg(F.abs(F.lit(mean) - F.col("support_score"))).alias("baseline"),
    ).first()
    return float(row["model"]), float(row["baseline"])


def completion_curve(prior_daily: DataFrame) -> DataFrame:
    """Each prior election's cumulative returns by day offset, with its final total.

    ``prior_daily`` has (election, offset, returned) for completed elections.
    ``forecast_final_returns`` pools these into one completion share,
    weighting each election by its volume.
    """
    totals = prior_daily.groupBy("election").agg(F.sum("returned").alias("_total"))
    w = Window.partitionBy("election").orderBy("offset").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = prior_daily.withColumn("_cum", F.sum("returned").over(w))
    return cum.join(totals, "election")


def forecast_final_returns(
    county_daily: DataFrame,
    prior_daily: DataFrame,
    election_day: dt.date | None,
    as_of: dt.date,
    counties: DataFrame | None = None,
) -> DataFrame:
    """Per county: returns so far, expected completion share and forecast total.

    The completion share at the last complete day (as_of minus one, counted
    from election day) comes from prior elections' curves; the forecast
    divides returns so far by it. Without a usable curve the forecast equals
    the returns so far. ``counties`` (CountyName) adds those without returns,
    with zeros.
    """
    last_day = as_of - dt.timedelta(days=1)
    offset = (last_day - election_day).days if election_day is not None else None
    so_far = county_daily.groupBy("CountyName").agg(F.sum("TotalReturned").alias("returned_to_date"))
    if counties is not None:
        missing = counties.select("CountyName", F.lit(0).cast("bigint").alias("returned_to_date"))
        so_far = so_far.unionByName(missing).groupBy("CountyName").agg(F.sum("returned_to_date").alias("returned_to_date"))
    share_value = None
    if offset is not None:
        curve = completion_curve(prior_daily)
        # Each prior election's cumulative returns as of ``offset``.
        at = curve.filter(F.col("offset") <= F.lit(offset)).groupBy("election").agg(F.max("_cum").alias("_cum"))
        totals = curve.select("election", "_total").distinct()
        pooled = totals.join(at, "election", "left").agg(
            (F.sum(F.coalesce("_cum", F.lit(0))) / F.sum("_total")).alias("_share")
        )
        share_value = pooled.first()["_share"]
    share = F.lit(share_value).cast("double")
    usable = share.isNotNull() & (share > F.lit(0.0))
    return so_far.select(
        "CountyName",
        F.col("returned_to_date").cast("bigint").alias("returned_to_date"),
        share.alias("completion_share"),
        F.when(usable, F.col("returned_to_date") / share)
        .otherwise(F.col("returned_to_date").cast("double"))
        .alias("forecast_final"),
    )
