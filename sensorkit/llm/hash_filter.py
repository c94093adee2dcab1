"""A filter of fixed size that drops most rows without a partner before they are shuffled."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size in bits; it never grows with the data. 8 MB go to each executor.
BITS = 26


def hash_filter(hashes: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A test for 64-bit hashes (uint64): all in the one column of ``hashes`` pass, few others do.

    With far more hashes than bits most others pass too; the join that follows then does all
    the work, and results stay the same.
    """
    name = hashes.columns[0]
    bit = F.shiftrightunsigned(name, 64 - BITS)
    rows = (hashes.select(F.shiftright(bit, 6).alias("place"),
                          F.expr(f"shiftleft(1L, int(shiftrightunsigned({name}, {64 - BITS}) & 63))").alias("bit"))
            .groupBy("place").agg(F.bit_or("bit").alias("bits")).toPandas())
    table = np.zeros(1 << (BITS - 6), np.int64)
    table[rows["place"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    table = table.view(np.uint64)

    def passes(values: np.ndarray) -> np.ndarray:
        bits = values >> np.uint64(64 - BITS)
        return (table[(bits >> np.uint64(6)).astype(np.int64)] >> (bits & np.uint64(63))) & np.uint64(1) > 0

    return passes
