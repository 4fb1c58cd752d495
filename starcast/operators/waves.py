"""Run a large step in sequential batches of keys (waves), so only one batch's shuffle files are on disk at a time."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from starcast.session import run_concurrently
from starcast.sources.storage import materialize_parts

ROWS_PER_WAVE = 500_000
# Every wave scans the step's input. Capping the wave count keeps the total work linear in the input size.
MAX_WAVES = 4


@dataclass(frozen=True)
class Waves:
    """Hash-partitions keys into ``count`` disjoint batches (waves). The wave count does not affect results."""

    count: int = 1

    @classmethod
    def for_rows(cls, n_rows: int) -> Waves:
        return cls(min(MAX_WAVES, max(1, math.ceil(n_rows / ROWS_PER_WAVE))))

    def shares(self, key: Column | str) -> list[Column]:
        """Return one filter predicate per wave. Together they cover every value of ``key``, including null."""
        # The constant keeps waves independent of buckets and tiles, which hash the same keys.
        wave_id = pmod(xxhash64(key, lit("wave")), lit(self.count))
        return (
            [wave_id == index for index in range(self.count)]
            if self.count > 1
            else [lit(True)]
        )

    def gather(self, parts: Iterable[DataFrame]) -> DataFrame:
        """Union ``parts``, materializing them sequentially if there are multiple waves and staying lazy otherwise."""
        return (
            materialize_parts(parts)
            if self.count > 1
            else reduce(DataFrame.unionByName, parts)
        )

    def run(self, spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
        """Run independent steps, sequentially for multiple waves or concurrently for one, and return their results."""
        return (
            [step() for step in steps]
            if self.count > 1
            else run_concurrently(spark, *steps)
        )
