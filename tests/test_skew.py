"""A voter id holding a third of the voter file is joined apart and counted in full."""

from collections import Counter

from pyspark.sql import functions as F

from ballotlens.operators.resolve import join_voter_rows
from ballotlens.operators.skew import hot_keys, left_join_split_hot
from ballotlens.plans.context import report_context
from ballotlens.schemas import VOTER_FILE
from ballotlens.sources.tables import Tables, read_tables


def _hot_voter_file(spark, voters, hot_id, copies):
    # Made-up copies of one voter row, a third of the table.
    row = voters.filter(F.col("voter_id") == hot_id).limit(1)
    extra = row.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(copies)))).drop("_copy")
    return voters.unionByName(extra.select(*VOTER_FILE.fieldNames()))


def test_hot_voter_key_split_matches_plain_join(spark, small_tables):
    tables = read_tables(spark, small_tables)
    ctx = report_context(tables, None, None)
    hot_id = ctx.resolved.filter(F.col("voter_id").isNotNull()).select("voter_id").first()[0]
    copies = tables.voters.count() // 2
    voters = _hot_voter_file(spark, tables.voters, hot_id, copies)
    assert hot_keys(voters, "voter_id") == [hot_id]

    # Raw scores hold NaN, which never equals itself in Python; compare the other columns.
    voters_cmp = voters.drop("support_score")
    plain = ctx.resolved.select("voter_id", "status").join(voters_cmp, "voter_id", "left")
    split = left_join_split_hot(ctx.resolved.select("voter_id", "status"), voters_cmp, "voter_id", [hot_id])
    assert Counter(map(tuple, split.select(*plain.columns).collect())) == Counter(map(tuple, plain.collect()))
    plan = split._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan

    skewed = report_context(Tables(tables.ballots, voters, tables.localities, tables.calendar), None, None)
    per_id = skewed.attached.filter(F.col("voter_id") == hot_id).count()
    assert per_id == copies + 1
    assert skewed.attached.count() == ctx.attached.count() + copies


def test_no_hot_keys_on_ordinary_voter_file(spark, small_tables):
    voters = read_tables(spark, small_tables).voters
    assert hot_keys(voters, "voter_id") == []
    ballots = spark.createDataFrame([(None, "Marked")], "voter_id long, status string")
    rows = join_voter_rows(ballots, voters).collect()
    assert len(rows) == 1 and rows[0].party == "Unknown"


def test_split_join_equals_left_join_for_any_hot_list(spark):
    ballots = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (None, "d")], "voter_id long, status string")
    voters = spark.createDataFrame([(1, "x"), (1, "y"), (3, "z"), (9, "w")], "voter_id long, party string")
    plain = sorted(map(str, ballots.join(voters, "voter_id", "left").collect()))
    for hot in ([], [1], [2], [2, 1, 77], [1, 2, 3, 9]):
        assert sorted(map(str, left_join_split_hot(ballots, voters, "voter_id", hot).collect())) == plain


def test_replaced_voter_file_keeps_every_ballot(spark, scratch):
    ballots = spark.createDataFrame([(7, "a"), (8, "b")], "voter_id long, status string")
    path = f"{scratch}/voters"
    for ids in ([7] * 3000 + list(range(100, 200)), [8]):
        spark.createDataFrame([(i, "x") for i in ids], "voter_id long, party string").write.mode("overwrite").parquet(path)
        voters = spark.read.parquet(path)
        joined = left_join_split_hot(ballots, voters, "voter_id", hot_keys(voters, "voter_id"))
        assert {r.voter_id for r in joined.collect()} == {7, 8}
