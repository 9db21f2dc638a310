"""Helpers for running this package's NumPy code in Spark tasks on size-bounded slices."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from itertools import pairwise
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from scoutlake.checkpoints import create_staging_dir
from scoutlake.sources.files import qualified, write_bytes

# Keep slices small: intermediate arrays are tens of times larger than the input text.
SLICE_SIZE = 1 << 19

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package's source to the executors once per application, so it need not be installed there."""
    if spark.sparkContext in _shipped_contexts:
        return
    buffer = io.BytesIO()
    directories = [("scoutlake", resources.files("scoutlake"))]
    with zipfile.ZipFile(buffer, "w") as archive:
        for prefix, directory in directories:
            for entry in directory.iterdir():
                if entry.is_dir():
                    directories.append((f"{prefix}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
    path = qualified(spark, f"{create_staging_dir(spark)}/scoutlake_tasks.zip")
    write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_SIZE) -> list[slice]:
    """Group whole rows into consecutive slices whose total size, excluding the last row, is below ``limit``."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(sizes)])]


def row_sizes(column: pa.Array) -> np.ndarray:
    """Return each row's length in bytes or list elements, plus a fixed per-row overhead."""
    lengths = (
        column.value_lengths()
        if pa.types.is_list(column.type)
        else pc.binary_length(column)
    )
    return lengths.fill_null(0).to_numpy() + 64


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``limit`` bytes or list elements of ``column``."""
    for batch in batches:
        for row_slice in slice_by_size(row_sizes(batch[column]), limit):
            yield batch[row_slice]


def map_column(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], column: Column, ddl: str
) -> Column:
    """Apply ``func`` to size-bounded slices of ``column`` in an Arrow UDF with return type ``ddl``."""
    ship_package(spark)

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_size(row_sizes(batch)):
                yield func(batch[row_slice])

    return arrow_udf(map_slices, ddl)(column)
