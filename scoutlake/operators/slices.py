"""Range partitioning into similarly sized slices, so that a window never spans an entire skewed group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, get, lit, sort_array
from pyspark.sql.types import ArrayType

from scoutlake.functions.arrays import count_below

# Target number of rows for one task to sort. Each task gets several slices to smooth out hash partitioning skew.
ROWS_PER_TASK = 100_000
_SLICES_PER_TASK = 8
MAX_SLICES = 8192
_SAMPLES_PER_SLICE = 16


class RangeSlices:
    """Range partitioner that splits the ``key`` column into ``count`` ranges at the sorted boundaries ``cuts``.

    Boundaries come from a sample of a few rows per slice and are embedded in the plan as a literal, so slice
    assignment is deterministic across recomputation. An input that fits in one task gets a single slice.
    """

    def __init__(
        self, df: DataFrame, key: str, row_count: int, task_rows: int = ROWS_PER_TASK
    ):
        self._key = key
        self.count = (
            1
            if row_count <= task_rows
            else min(_SLICES_PER_TASK * row_count // task_rows, MAX_SLICES)
        )
        boundaries_json = self._sample_cuts(df, row_count) if self.count > 1 else "[]"
        self.cuts = sort_array(
            from_json(lit(boundaries_json), ArrayType(df.schema[key].dataType))
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``, a slice ID that is non-decreasing in the key.

        A key equal to a boundary gets its own odd-numbered slice. Any hot key frequent enough to fill a slice
        becomes a boundary, which keeps the even-numbered slices small.
        """
        key, index = col(self._key), col("_slice")
        indexed = df.withColumn("_slice", count_below(self.cuts, key, self.count))
        return indexed.withColumn(
            "_slice", index * 2 + get(self.cuts, index).eqNullSafe(key).cast("int")
        )

    def _sample_cuts(self, df: DataFrame, row_count: int) -> str:
        sample = df.select(self._key).sample(
            fraction=min(self.count * _SAMPLES_PER_SLICE / row_count, 1.0), seed=0
        )
        sorted_keys = sample.selectExpr(
            f"sort_array(collect_list({self._key})) AS keys"
        )
        quantiles = f"transform(sequence(1, {self.count - 1}), i -> get(keys, int(i / {self.count} * size(keys))))"
        return sorted_keys.selectExpr(f"to_json(array_compact({quantiles}))").first()[0]
