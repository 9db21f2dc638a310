"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from scoutlake.sources.files import make_temp_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="scoutlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_staging_dir(spark: SparkSession) -> str:
    """Create a staging directory under the checkpoint directory for the lifetime of the Spark application."""
    return make_temp_folder(spark, get_checkpoint_dir(spark), "scoutlake_step")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage and return the checkpointed DataFrame."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def observe_metrics(
    df: DataFrame, metrics: Mapping[str, str]
) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects the SQL aggregates in ``metrics`` during the result's next action."""
    observation = Observation()
    columns = [expr(f"{aggregate} AS {name}") for name, aggregate in metrics.items()]
    return df.observe(observation, *columns), observation


def materialize_with_metrics(
    df: DataFrame, metrics: Mapping[str, str]
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and evaluate the SQL aggregates in ``metrics`` in the same pass."""
    observed_df, observation = observe_metrics(df, metrics)
    return materialize(observed_df), observation.get


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows in the same pass."""
    materialized_df, metrics = materialize_with_metrics(df, {"row_count": "count(*)"})
    return materialized_df, metrics["row_count"]


def materialize_parquet_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like ``materialize_with_count``, but write Parquet to the checkpoint directory. Use for iterative state.

    A checkpoint inherits its plan's size estimate, which joins inflate without bound across iterations.
    Parquet files have an accurate size, which also lets Spark decide when to broadcast them.
    """
    path = f"{create_staging_dir(df.sparkSession)}/rows"
    observed_df, observation = observe_metrics(df, {"row_count": "count(*)"})
    observed_df.write.parquet(path)
    return (
        df.sparkSession.read.schema(df.schema).parquet(path),
        observation.get["row_count"],
    )
