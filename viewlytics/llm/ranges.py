"""Splitting a table into key ranges that are the same in every run."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys drawn for each range to set its bounds.
DRAWN = 64
#: Beyond this many, ranges grow in place of becoming more.
MOST_RANGES = 20_000
LEAST = -(1 << 63)


class Ranges(NamedTuple):
    """Smallest key of all, and the first key of every range after the first. Null keys count as smallest."""

    first: int
    bounds: np.ndarray

    @property
    def count(self) -> int:
        return len(self.bounds) + 1

    def number(self, key: Column) -> Column:
        """Number of the range that holds ``key``."""
        bounds = self.bounds

        @F.pandas_udf("int")
        def find(keys: pd.Series) -> pd.Series:
            return pd.Series(np.searchsorted(bounds, keys.to_numpy(), side="right"))

        return find(F.coalesce(key, F.lit(LEAST)))


def key_ranges(df: DataFrame, key: str, rows: int) -> Ranges:
    """Ranges of about ``rows`` rows each.

    Bounds come from keys drawn by their hash, so they depend on the keys
    alone, not on how the table is split. The draw thins out as rows grow: the
    driver gets about 64 keys for each range.
    """
    keys = df.select(F.coalesce(F.col(key), F.lit(LEAST)).alias("key"))
    total, first = keys.agg(F.count("*"), F.min("key")).first()
    wanted = min(MOST_RANGES, -(-total // rows))
    if wanted < 2:
        return Ranges(LEAST if first is None else first, np.zeros(0, dtype=np.int64))
    step = max(1, total // wanted // DRAWN)
    drawn = sorted(r[0] for r in keys.where(F.pmod(F.xxhash64("key"), F.lit(step)) == 0).distinct().collect())
    cuts = {drawn[len(drawn) * i // wanted] for i in range(1, wanted)} if drawn else set()
    return Ranges(first, np.array(sorted(cuts - {first}), dtype=np.int64))
