"""Joins that stay balanced when one key holds a large share of a side's rows.

A left outer join can only be split by adaptive execution on its preserved
(left) side. When the other side has a hot key, say one voter id repeated in
a third of the voter file, every copy would land in one task. The join is
therefore cut in two:

* cold keys: the ordinary shuffle join, now free of the hot keys;
* hot keys: the few matching left rows are broadcast (they are counted first)
  and the right side's hot rows stream past them with no shuffle at all; left
  rows whose key the right side lacks are kept with NULL right columns.

Hot keys are found from a small sample of the right side's key column. The
sample only decides how rows are routed: the result is that of a plain left join
for any list of hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlens.session import bounded_broadcast

# A key is hot when the sample puts it at this share of the right side or more,
# or at the rows of one shuffle partition, whichever is less.
HOT_SHARE = 0.01
# Fraction of right-side rows sampled to look for hot keys.
SAMPLE_FRACTION = 0.01
# Sampled occurrences needed before a key can count as hot; a false alarm
# only changes how rows are routed, never the result.
MIN_SAMPLED = 5


# Hot keys found per (application, input plan, key). If the input has changed
# since, its rows are routed less evenly; the result stays that of a left join.
_FOUND: dict[tuple, list] = {}


def hot_keys(
    df: DataFrame,
    key: str,
    share: float = HOT_SHARE,
    fraction: float = SAMPLE_FRACTION,
    seed: int = 17,
) -> list:
    """Non-NULL values of ``key`` that hold at least ``share`` of ``df``'s rows (estimated).

    Remembered per Spark application and input plan, so reports built on the
    same voter file sample it once.
    """
    share = min(share, 1 / max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    memo = (df.sparkSession.sparkContext.applicationId, df.semanticHash(), key, share, fraction, seed)
    if memo not in _FOUND:
        _FOUND[memo] = _find_hot_keys(df, key, share, fraction, seed)
    return list(_FOUND[memo])


def _find_hot_keys(df: DataFrame, key: str, share: float, fraction: float, seed: int) -> list:
    sample = df.select(key).filter(F.col(key).isNotNull()).sample(False, fraction, seed)
    counts = sample.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).persist()
    try:
        total = counts.agg(F.sum("_n")).first()[0] or 0
        threshold = max(MIN_SAMPLED, share * total)
        rows = counts.filter(F.col("_n") >= threshold).collect()  # at most 1 / share keys
    finally:
        counts.unpersist()
    return [r[key] for r in rows]


def left_join_split_hot(left: DataFrame, right: DataFrame, key: str, hot: list) -> DataFrame:
    """``left.join(right, key, "left")`` with rows of ``hot`` keys joined separately.

    The hot part is an inner join that streams the right side, plus the hot
    left rows that find no partner there.
    """
    if not hot:
        return left.join(right, on=key, how="left")
    is_hot = F.col(key).isin(*hot)
    cold = left.filter(~is_hot | F.col(key).isNull()).join(
        right.filter(~is_hot | F.col(key).isNull()), on=key, how="left"
    )
    hot_right = right.filter(is_hot)
    hot_left = bounded_broadcast(left.filter(is_hot))
    hot_part = hot_right.join(hot_left, on=key, how="inner")
    alone = left.filter(is_hot).join(F.broadcast(hot_right.select(key).distinct()), on=key, how="left_anti")
    return cold.unionByName(hot_part.select(*cold.columns)).unionByName(alone, allowMissingColumns=True)
