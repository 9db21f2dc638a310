"""Upserts into a partitioned, file-based table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from scoutlake.checkpoints import materialize_with_metrics
from scoutlake.functions.sql import struct_of
from scoutlake.operators.joins import broadcast_if_small, join_on
from scoutlake.session import run_concurrently
from scoutlake.sources.lakehouse import (
    AUDIT,
    Lakehouse,
    Partition,
    StagedOverwrite,
    Table,
)


class KeyedTable:
    """A table that stores one row per key: the row with the highest ``version`` merged so far.

    Merges are idempotent and independent of batch order. A merge scans the keys of the partitions its batch touches
    and rewrites only those that receive a new key or a newer version. A key must therefore always map to the same
    partition, and partitions should be small.

    If a key's latest row fails the ``keep`` predicate, the key is deleted. The key and version are recorded in a
    tombstone table so that a late-arriving older version cannot reinsert it.
    """

    def __init__(
        self,
        lake: Lakehouse,
        table: Table,
        keys: Sequence[str],
        version: Sequence[str],
        keep: str | None = None,
    ):
        self._lake = lake
        self._table = table
        self._keys = keys
        self._version = struct_of(
            f"{expr} AS part_{index}" for index, expr in enumerate(version)
        )
        self._keep = keep or "true"
        self._tombstones = Table(
            AUDIT,
            f"{table.name}_tombstones",
            f"Keys deleted from {table.name}.",
            table.partition_by,
            table.buckets,
        )
        self._parts = [table, self._tombstones] if keep else [table]
        lake.recover(*self._parts)
        lake.fold_buckets(*self._parts)

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the current rows. If ``schema`` is given, a table that does not exist yet reads as empty."""
        return self._lake.read(self._table, schema)

    def merge(self, batch: DataFrame) -> set[Partition]:
        """Apply the upserts and deletes in ``batch`` (one row per key) and return the partitions present in it.

        The table and its tombstones are updated atomically. No files are rewritten if the batch has nothing newer.
        """
        updates, batch_partitions, row_count = self._materialized(batch)
        changed_partitions = batch_partitions
        existing_tables = filter(self._lake.exists, self._parts)
        target_dfs = {
            table: self._lake.read(table, self._share_of(table, updates).schema)
            for table in existing_tables
        }
        if target_dfs and batch_partitions:
            version_sql = {self._table: self._version, self._tombstones: "version"}
            current_versions = (
                df.filter(table.in_partitions(batch_partitions)).selectExpr(
                    *self._keys, f"{version_sql[table]} AS _held"
                )
                for table, df in target_dfs.items()
            )
            joined = join_on(
                updates, reduce(DataFrame.union, current_versions), self._keys, "left"
            )
            newer_rows = joined.filter(
                f"_held IS NULL OR {self._version} > _held"
            ).drop("_held")
            updates, changed_partitions, row_count = self._materialized(newer_rows)
        if target_dfs and not changed_partitions:
            return batch_partitions

        def stage_partitions(overwrite: StagedOverwrite, table: Table) -> None:
            merged = self._share_of(table, updates)
            if table in target_dfs:
                updated_keys = broadcast_if_small(
                    updates.select(*self._keys), row_count
                )
                merged = merged.unionByName(
                    join_on(target_dfs[table], updated_keys, self._keys, "anti")
                )
            overwrite.partitions(
                merged.hint("rebalance", *table.partition_by), table, changed_partitions
            )

        with self._lake.replacing() as overwrite:
            run_concurrently(
                self._lake.spark,
                [partial(stage_partitions, overwrite, table) for table in self._parts],
            )
        return batch_partitions

    def _share_of(self, table: Table, df: DataFrame) -> DataFrame:
        if table is self._table:
            return df.filter(self._keep)
        columns = dict.fromkeys([*self._keys, *table.partition_by])
        return df.filter(f"({self._keep}) IS NOT TRUE").selectExpr(
            *columns, f"{self._version} AS version"
        )

    def _materialized(self, df: DataFrame) -> tuple[DataFrame, set[Partition], int]:
        df, metrics = materialize_with_metrics(
            df, {"partitions": self._table.partitions_present, "rows": "count(*)"}
        )
        return df, set(map(tuple, metrics["partitions"])), metrics["rows"]
