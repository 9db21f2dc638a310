"""Lakehouse table storage and catalog management, with one namespace per layer under a single root directory."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scoutlake.checkpoints import get_checkpoint_dir
from scoutlake.functions.sql import sql_name, sql_text, struct_of
from scoutlake.session import run_concurrently
from scoutlake.sources import files
from scoutlake.sources.staging import finish_pending_commits, staged

BRONZE, SILVER, GOLD, AUDIT = LAYERS = ("bronze", "silver", "gold", "audit")

# The values of a table's partition columns.
Partition = tuple[int | date | None, ...]


class Table(NamedTuple):
    """A table definition: layer, name, comment and partition columns.

    If the last partition column is a modulo bucket id, ``buckets`` is the number of buckets.
    """

    layer: str
    name: str
    comment: str
    partition_by: tuple[str, ...] = ()
    buckets: int | None = None

    @property
    def folder(self) -> str:
        """The table directory, relative to the lakehouse root."""
        return f"{self.layer}/{self.name}"

    def in_partitions(self, partitions: Collection[Partition]) -> str:
        """Build a SQL predicate that matches rows in any of the given partitions."""
        (*parent_cols, leaf_col), values_by_parent, predicates = (
            self.partition_by,
            defaultdict(list),
            [],
        )
        for *parent, leaf_value in partitions:
            values_by_parent[tuple(parent)].append(leaf_value)
        for parent, values in values_by_parent.items():
            leaf_filter = (
                f"{leaf_col} IN ({', '.join(map(_partition_literal, values))})"
                + f" OR {leaf_col} IS NULL" * (None in values)
            )
            parent_filters = [
                f"{col} <=> {_partition_literal(value)}"
                for col, value in zip(parent_cols, parent, strict=True)
            ]
            predicates.append(" AND ".join([*parent_filters, f"({leaf_filter})"]))
        return " OR ".join(predicates) or "false"

    @property
    def partitions_present(self) -> str:
        """A SQL aggregate expression that collects the distinct partition values."""
        return f"collect_set({struct_of(self.partition_by)})"


class Lakehouse:
    """Manages tables named ``<prefix>_<layer>.<name>`` and stored in ``<root>/<layer>/<name>``.

    Landing files, streaming checkpoints and stored schemas share the same root. The files are the source of truth:
    a table missing from the catalog is registered from its directory. A prefix already bound to another root is
    rejected to avoid overwriting that lakehouse's tables. Run only one writer per table at a time.

    Overwrites are staged and committed only when complete, so a failed write leaves all tables unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "scoutlake",
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.root = files.qualified(spark, root)
        self.prefix = prefix
        self.file_format = file_format
        for layer in filter(
            lambda layer: spark.catalog.databaseExists(self._namespace(layer)), LAYERS
        ):
            db_location = unquote(
                spark.catalog.getDatabase(self._namespace(layer)).locationUri
            )
            if files.qualified(spark, db_location) != self.path(layer):
                raise ValueError(
                    f"The prefix {prefix} already belongs to {db_location}; choose another for {root}."
                )
        finish_pending_commits(spark, self.root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lakehouse:
        """Create an empty lakehouse in the shared checkpoint directory, for jobs run without one."""
        name = f"scoutlake_{uuid.uuid4().hex[:12]}"
        return cls(spark, f"{get_checkpoint_dir(spark)}/{name}", prefix=name)

    def path(self, *parts: str) -> str:
        """Join ``parts`` into a path under the root."""
        return "/".join([self.root, *parts])

    def location(self, table: Table) -> str:
        """Return the table's data directory."""
        return self.path(table.folder)

    def identifier(self, table: Table) -> str:
        """Return the table's qualified SQL identifier."""
        return f"{self._namespace(table.layer)}.{sql_name(table.name)}"

    def create_namespaces(self, *layers: str) -> None:
        """Create any missing namespaces for the given layers (all layers by default)."""
        for layer in layers or LAYERS:
            location = sql_text(self.path(layer))
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self._namespace(layer)} LOCATION {location}"
            )

    def exists(self, table: Table) -> bool:
        """Return whether anything has been written to the table."""
        return bool(files.list_names(self.spark, self.location(table)))

    def read(self, table: Table, schema: StructType | None = None) -> DataFrame:
        """Read the table, registering it if needed. If ``schema`` is given, a missing table reads as empty."""
        if not self.spark.catalog.tableExists(self.identifier(table)):
            self.register(table, schema)
        return self.spark.table(self.identifier(table))

    @contextmanager
    def replacing(self) -> Iterator[StagedOverwrite]:
        """Stage table and partition overwrites. Commit them all on exit, or discard them if the block raises."""
        with staged(self.spark, self.root) as (staging_dir, staged_paths):
            overwrite = StagedOverwrite(self, staging_dir, staged_paths)
            yield overwrite
        for table, schema in overwrite.schemas.items():
            self.register(table, schema)

    def recover(self, *tables: Table) -> None:
        """Complete any interrupted commits and refresh the catalog metadata for ``tables``."""
        finish_pending_commits(self.spark, self.root)
        for table in filter(
            lambda table: self.spark.catalog.tableExists(self.identifier(table)), tables
        ):
            self._refresh(table)

    def fold_buckets(self, *tables: Table) -> None:
        """Rebucket tables written with a multiple of their current bucket count, so keys map to the right bucket."""
        for table in (table for table in tables if table.buckets):
            bucket_ids = (
                path.rpartition("=")[2]
                for path in _list_stored_partitions(self.spark, self.root, table)
            )
            if any(
                bucket_id.isdigit() and int(bucket_id) >= table.buckets
                for bucket_id in bucket_ids
            ):
                df = self.read(table)
                bucket_col = table.partition_by[-1]
                rebucketed = df.withColumn(bucket_col, df[bucket_col] % table.buckets)
                self.write(rebucketed.hint("rebalance", *table.partition_by), table)

    def write(self, df: DataFrame, table: Table) -> DataFrame:
        """Overwrite the table with ``df`` and return the written table."""
        return self.write_all({table: df})[table]

    def write_all(self, table_dfs: Mapping[Table, DataFrame]) -> dict[Table, DataFrame]:
        """Overwrite multiple tables concurrently and commit them atomically."""
        with self.replacing() as overwrite:
            run_concurrently(
                self.spark,
                [
                    partial(overwrite.table, df, table)
                    for table, df in table_dfs.items()
                ],
            )
        return {
            table: self.read(table).selectExpr(*map(sql_name, df.columns))
            for table, df in table_dfs.items()
        }

    def append(self, df: DataFrame, table: Table) -> None:
        """Append ``df`` to the table."""
        df.write.save(
            self.location(table),
            self.file_format,
            "append",
            partitionBy=list(table.partition_by) or None,
        )
        self.register(table, df.schema)

    def replace_partitions(
        self, df: DataFrame, table: Table, partitions: Collection[Partition]
    ) -> None:
        """Overwrite only the given partitions with their rows in ``df``, emptying those that have no rows in it."""
        with self.replacing() as overwrite:
            overwrite.partitions(df, table, partitions)

    def register(self, table: Table, schema: StructType | None = None) -> None:
        """Create or update the table's catalog entry to match its files and, if given, ``schema``."""
        identifier = self.identifier(table)
        location = self.location(table)
        schema = (
            schema or self.spark.read.load(location, self.file_format).schema
        ).toNullable()
        if not self._is_registered_with(table, schema):
            self.create_namespaces(table.layer)
            files.make_folder(self.spark, location)
            partition_clause = (
                f"PARTITIONED BY ({', '.join(table.partition_by)})"
                if table.partition_by
                else ""
            )
            # The table is external, so dropping it does not delete its data files.
            self.spark.sql(f"DROP TABLE IF EXISTS {identifier}")
            self.spark.sql(
                f"CREATE TABLE {identifier} ({schema.toDDL()}) USING {self.file_format} {partition_clause} "
                f"LOCATION {sql_text(location)} COMMENT {sql_text(table.comment)}"
            )
        elif self.spark.catalog.getTable(identifier).description != table.comment:
            self.spark.sql(
                f"COMMENT ON TABLE {identifier} IS {sql_text(table.comment)}"
            )
        self._refresh(table)

    def _refresh(self, table: Table) -> None:
        catalog = self.spark.catalog
        (catalog.recoverPartitions if table.partition_by else catalog.refreshTable)(
            self.identifier(table)
        )

    def _namespace(self, layer: str) -> str:
        return sql_name(f"{self.prefix}_{layer}")

    def _is_registered_with(self, table: Table, schema: StructType) -> bool:
        identifier = self.identifier(table)
        column_types = {field.name: field.dataType.simpleString() for field in schema}
        return (
            self.spark.catalog.tableExists(identifier)
            and dict(self.spark.table(identifier).dtypes) == column_types
        )


class StagedOverwrite:
    """Pending table and partition overwrites in a staging directory. Multiple threads may stage writes at once."""

    def __init__(self, lake: Lakehouse, staging_dir: str, staged_paths: list[str]):
        self._lake = lake
        self._draft = staging_dir
        self._folders = staged_paths
        self.schemas: dict[Table, StructType] = {}

    def table(self, df: DataFrame, table: Table) -> None:
        """Stage a full overwrite of the table with ``df``."""
        self._write(df, table)
        self._folders.append(table.folder)

    def partitions(
        self,
        df: DataFrame,
        table: Table,
        partitions: Collection[Partition] | None = None,
    ) -> None:
        """Stage an overwrite of ``partitions``, even those with no rows in ``df``. Defaults to all those in ``df``."""
        filtered_df = (
            df if partitions is None else df.filter(table.in_partitions(partitions))
        )
        if not self._lake.exists(table):
            self.table(filtered_df, table)
            return
        self._write(filtered_df, table)
        spark = self._lake.spark
        staged_paths = _list_stored_partitions(spark, self._draft, table)
        for empty_dir in {
            _partition_folder(table, partition) for partition in partitions or ()
        }.difference(staged_paths):
            if files.exists(spark, self._lake.path(empty_dir)):
                files.make_folder(spark, f"{self._draft}/{empty_dir}")
                staged_paths.append(empty_dir)
        self._folders.extend(staged_paths)

    def read(self, table: Table) -> DataFrame:
        """Read the table's staged rows. The DataFrame is valid only until the overwrite is committed."""
        return self._lake.spark.read.load(
            f"{self._draft}/{table.folder}", self._lake.file_format, self.schemas[table]
        )

    def _write(self, df: DataFrame, table: Table) -> None:
        partition_by = list(table.partition_by) or None
        df.write.save(
            f"{self._draft}/{table.folder}",
            self._lake.file_format,
            partitionBy=partition_by,
        )
        self.schemas[table] = df.schema


def _list_stored_partitions(spark: SparkSession, root: str, table: Table) -> list[str]:
    paths = [table.folder]
    for _ in table.partition_by:
        paths = [
            f"{parent}/{name}"
            for parent in paths
            for name in files.list_names(spark, f"{root}/{parent}")
        ]
    return paths


def _partition_literal(value: int | date | None) -> str:
    if value is None:
        return "NULL"
    return f"DATE '{value}'" if isinstance(value, date) else f"{value:d}"


def _partition_folder(table: Table, partition: Partition) -> str:
    values = (
        "__HIVE_DEFAULT_PARTITION__" if value is None else value for value in partition
    )
    return "/".join([table.folder, *map("{}={}".format, table.partition_by, values)])
