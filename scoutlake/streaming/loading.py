"""Incremental ingestion from the landing zone into bronze, loading each file exactly once."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from scoutlake.sources.bronze import BronzeTable
from scoutlake.sources.landing import LandingZone
from scoutlake.streaming.drain import FILES_PER_BATCH, drain_available


def ingest_incremental(
    landing: LandingZone,
    bronze: BronzeTable,
    max_files_per_batch: int = FILES_PER_BATCH,
    run_by_run: bool = False,
) -> DataFrame:
    """Append files that have not been ingested yet and return the full bronze table.

    Files are tracked by path, so the same records under a new file name are ingested again and deduplicated
    in silver. Load IDs combine the checkpoint's query ID with the batch ID, so losing a checkpoint produces
    duplicates but never causes a new batch to be mistaken for one that was already loaded.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        append = (
            partial(bronze.append_run_by_run, landing=landing)
            if run_by_run
            else bronze.append
        )
        append(batch_df, f"{query_id}-{batch_id:08d}")

    drain_available(
        bronze.lake, "ingest_bronze", landing.stream(max_files_per_batch), append_batch
    )
    return bronze.read()
