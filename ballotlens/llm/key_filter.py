"""A small table of bits that tells which rows may find a partner in a join.

Rows that can't are left out before the join shuffles them. A few others pass too,
so the join still decides; the table only saves moving most rows that it would drop.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sixteen bits for a key, up to 32 MB in all; with more keys, more other rows pass.
BITS_PER_KEY, MIN_BITS, MAX_BITS = 16, 1 << 16, 1 << 28


class KeyFilter:
    """Made from a column of 64-bit hashes; their low bits choose the place."""

    def __init__(self, keys: DataFrame, column: str):
        bits = min(max(1 << (BITS_PER_KEY * keys.count()).bit_length(), MIN_BITS), MAX_BITS)
        places = keys.select(F.col(column).bitwiseAND(bits - 1).alias("place"))
        words = places.groupBy(F.shiftright("place", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits")).toArrow()
        table = np.zeros(bits // 64, dtype=np.int64)
        table[words["word"].to_numpy()] = words["bits"].to_numpy()
        self.table = keys.sparkSession.sparkContext.broadcast(table)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """For each 64-bit hash, whether it may be a key."""
        hashes = hashes.view(np.int64)
        table = self.table.value
        return (table[(hashes >> 6) & (len(table) - 1)] >> (hashes & 63)) & 1 == 1

    def column(self, name: str) -> Column:
        """``may_hold`` for a column without nulls."""

        def test(hashes: pd.Series) -> pd.Series:
            return pd.Series(self.may_hold(hashes.to_numpy(dtype=np.int64)))

        return F.pandas_udf(test, "boolean")(name)
