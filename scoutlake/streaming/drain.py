"""Helpers for running availableNow streaming queries and reading Parquet tables as streams."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import AtomicType, StructField, StructType

from scoutlake.functions.sql import alias_expressions, sql_name, sql_text
from scoutlake.session import session_settings
from scoutlake.sources import files
from scoutlake.sources.lakehouse import Lakehouse

FILES_PER_BATCH = 10_000

BatchSink = Callable[[DataFrame, int], object]


def drain_available(
    lake: Lakehouse,
    job: str,
    stream_df: DataFrame,
    sink: BatchSink,
    mode: str = "append",
    state_partitions: int | None = None,
) -> None:
    """Process all available micro-batches with ``sink``, blocking until the last one is committed.

    Progress is tracked in the job's checkpoint. On restart, an interrupted batch is replayed with the same
    rows and batch ID, so the sink must be idempotent.

    State is distributed across the session's shuffle partitions, each of which writes files on every batch.
    Set ``state_partitions`` to use fewer partitions when the state stays small.
    """
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", lake.path("checkpoints", job)
    )
    settings = (
        {"spark.sql.shuffle.partitions": str(state_partitions)}
        if state_partitions
        else {}
    )
    with session_settings(lake.spark, settings):
        query = writer.trigger(availableNow=True).foreachBatch(sink).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def stream_table(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Stream the ``schema`` columns of the Parquet table at ``path``. Later runs pick up newly added files.

    The table may be a single file or any directory tree. Recursive file lookup disables Spark's partition
    discovery, so ``column=value`` partition values are parsed from each file's path instead.
    """
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    depth = len(re.findall("/+", files.qualified(spark, path)))
    return reader.parquet(path).selectExpr(
        *alias_expressions(
            {
                field.name: _column_or_partition_value_sql(field, depth)
                for field in schema
            }
        )
    )


def _column_or_partition_value_sql(field: StructField, root_depth: int) -> str:
    if not isinstance(field.dataType, AtomicType):
        return sql_name(field.name)
    pattern = sql_text(
        f"^(?:[^/]+/+){{{root_depth + 1},}}{re.escape(field.name)}=([^/]+)/"
    )
    value = f"nullif(nullif(regexp_extract(_metadata.file_path, {pattern}), ''), '__HIVE_DEFAULT_PARTITION__')"
    # Decode twice: the value is escaped once for the partition directory name and again for the URI.
    for _ in range(2):
        value = f"try_url_decode(replace({value}, '+', '%2B'))"
    return f"coalesce({sql_name(field.name)}, try_cast({value} AS {field.dataType.simpleString()}))"
