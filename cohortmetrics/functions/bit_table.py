"""A table of bits that tells tasks which keys a DataFrame lacks.

Its size is bounded however many keys there are, so it can be sent to every
task, where it keeps most other rows from being shuffled.  It never misses a
key.  Some foreign keys pass, more of them once the bound is reached, so what
passes must be harmless or be joined afterwards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_BITS = 28


class BitTable:
    """Two bits for each key; of foreign keys about one in a thousand passes below the bound."""

    def __init__(self, keys: DataFrame, key: str = "key"):
        """``key``: a 64-bit hash whose bits are evenly spread."""
        self.bits = min(MOST_BITS, max(10, int(keys.count()).bit_length() + 6))
        low = (1 << self.bits) - 1
        places = F.array(*(F.shiftrightunsigned(key, shift).bitwiseAND(low) for shift in self._shifts))
        words = keys.select(F.explode(places).alias("place")).groupBy(F.shiftright("place", 6).alias("at")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("set")).toArrow()
        table = np.zeros(1 << self.bits - 6, np.int64)
        table[words.column("at").to_numpy()] = words.column("set").to_numpy()
        self.table = table.view(np.uint64)

    @property
    def _shifts(self) -> tuple[int, int]:
        return 64 - self.bits, 64 - 2 * self.bits

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """False only for keys that the table lacks."""
        keys, low = keys.view(np.uint64), np.uint64((1 << self.bits) - 1)
        found = np.ones(len(keys), bool)
        for shift in self._shifts:
            place = keys >> np.uint64(shift) & low
            found &= (self.table[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
        return found

    def may_hold_hash(self, *columns: str) -> Column:
        """The same as a condition on the rows of a DataFrame, whose key is ``xxhash64`` of ``columns``."""

        @F.pandas_udf("boolean")
        def found(keys: pd.Series) -> pd.Series:
            return pd.Series(self.may_hold(keys.to_numpy()))

        return found(F.xxhash64(*columns))
