"""A size-bounded Bloom filter for pruning non-matching rows before a shuffle."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, shiftright

# 32 MiB. Beyond about 20 million keys the false positive rate rises, but there are never false negatives.
MAX_CELLS = 1 << 22
# Bit offsets into a key: four that select its bits within a cell, and one that selects the cell.
_BIT_SHIFTS, _CELL_SHIFT = (0, 6, 12, 18), 24


@dataclass(frozen=True)
class BloomFilter:
    cells: Broadcast

    @classmethod
    def of(cls, keys: DataFrame) -> BloomFilter:
        """Build a filter from a materialized DataFrame with a single column of 64-bit hashes."""
        cells = np.zeros(
            min(MAX_CELLS, 1 << max(12, keys.count().bit_length())), np.int64
        )
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        cell_index = shiftright("key", _CELL_SHIFT).bitwiseAND(len(cells) - 1)
        nonzero_cells = (
            keys.toDF("key")
            .groupBy(cell_index)
            .agg(bit_or(expr(bitmask_sql)))
            .toArrow()
        )
        cells[nonzero_cells[0].to_numpy()] = nonzero_cells[1].to_numpy()
        return cls(keys.sparkSession.sparkContext.broadcast(cells))

    def might_contain(self, keys: np.ndarray) -> np.ndarray:
        """Test signed 64-bit ``keys`` for membership. False positives are possible, but false negatives are not."""
        cells = self.cells.value
        bitmasks = np.bitwise_or.reduce(
            [1 << (keys >> shift & 63) for shift in _BIT_SHIFTS]
        )
        return cells[keys >> _CELL_SHIFT & (len(cells) - 1)] & bitmasks == bitmasks
