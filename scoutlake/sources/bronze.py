"""The append-only bronze table, which stores every landed record in its original nested structure."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from scoutlake.checkpoints import observe_metrics
from scoutlake.domain.record import record_schema
from scoutlake.functions.json import is_blank, parse_objects, sanitize_field_names
from scoutlake.functions.times import sql_time, utc_now
from scoutlake.sources import files
from scoutlake.sources.lakehouse import BRONZE, Lakehouse, Table
from scoutlake.sources.landing import PROVENANCE_SCHEMA, LandingZone
from scoutlake.sources.schemas import SchemaStore, evolve_schema, infer_schema_versions

BRONZE_PLAYERS = Table(
    BRONZE,
    "raw_players",
    "Every player record as it was landed, bad lines included.",
    ("load_id", "league_bits"),
)

# 64-bit mask of the leagues in a load (bit = league id mod 64). Each run fetches one league, so the mask is sparse.
_LEAGUE_BITMASK = """coalesce(bit_or(aggregate(statistics.league.id, 0L,
    (bits, id) -> bits | coalesce(shiftleft(1L, int(pmod(id, 64))), 0))), 0)"""
_LINEAGE_SCHEMA = f"{PROVENANCE_SCHEMA}, run_ts timestamp_ntz, loaded_at timestamp_ntz, source_file string, _rescued_data string"


def parse_lines(lines: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Parse non-blank lines as JSON, adding the ``parsed`` and ``fault`` columns from ``parse_objects``.

    Only the API's documented fields are validated; fields added by schema evolution cannot invalidate a line.
    """
    base_schema = record_schema()
    non_blank_lines = lines.filter(f"NOT {is_blank('line_text')}")
    return parse_objects(
        non_blank_lines, "line_text", schema or base_schema, checked=base_schema
    )


def prune_loads_by_league(bronze: DataFrame, league_id: int) -> DataFrame:
    """Prune bronze partitions whose bitmask rules out ``league_id``, so their files are never scanned."""
    return bronze.filter(f"bit_get(bigint(league_bits), {league_id % 64}) = 1")


class BronzeTable:
    """An append-only table with schema evolution; new fields read as null in older rows.

    Includes every column of a data directory's raw_players; provenance is null for lines that landed without it.
    Each load is written atomically to an immutable directory named after its load id, so retrying a failed load
    neither drops nor duplicates rows.
    """

    def __init__(self, lake: Lakehouse, table: Table = BRONZE_PLAYERS):
        self.lake = lake
        self._table = table
        self._schemas = SchemaStore(lake, table.name)
        self._lineage = StructType.fromDDL(
            ", ".join(
                [_LINEAGE_SCHEMA, *(f"{name} string" for name in table.partition_by)]
            )
        )

    def record_schema(self) -> StructType:
        """Return the stored record schema, with the original JSON keys as field names."""
        return self._schemas.load() or record_schema()

    def column_schema(self, schema: StructType | None = None) -> StructType:
        """Return the record schema with field names sanitized for use as column names."""
        return sanitize_field_names(
            schema or self.record_schema(), tuple(self._lineage.names)
        )

    def rows_of(self, lines: DataFrame) -> DataFrame:
        """Evolve the stored schema to fit ``lines`` and return one bronze row per non-blank line.

        Malformed lines are preserved verbatim in ``_rescued_data``.
        """
        schema = evolve_schema(self.record_schema(), lines)
        self._schemas.save(schema)
        return self._parsed(lines, schema)

    def append(self, lines: DataFrame, load_id: str) -> None:
        """Parse ``lines`` with ``rows_of`` and append them. No-op if ``load_id`` is already loaded."""
        if not self._is_loaded(load_id):
            self._write([self.rows_of(lines)], load_id)

    def append_run_by_run(
        self, lines: DataFrame, load_id: str, landing: LandingZone
    ) -> None:
        """Append complete ``landing`` files in run order, parsing each run with the schema evolved through that run.

        Runs that add no fields are batched with the previous run, so a long history needs few writes. The run is
        derived from the file path, so each write scans only its own files.
        """
        if not self._is_loaded(load_id):
            self._write(self._rows_by_schema(lines, landing), load_id)

    def import_history(self, records: DataFrame) -> None:
        """Bootstrap the table with historical records loaded elsewhere. Subsequent calls are no-ops."""
        if not self._is_loaded("history"):
            self._write([records], "history")

    def read(self) -> DataFrame:
        """Update the catalog entry to the current schema and read all loads with it."""
        self.lake.register(
            self._table, StructType([*self.column_schema(), *self._lineage])
        )
        return self.lake.read(self._table)

    def _rows_by_schema(
        self, lines: DataFrame, landing: LandingZone
    ) -> Iterator[DataFrame]:
        file_observation = Observation()
        ts = f"coalesce(run_ts, {sql_time(datetime.min)})"
        versions = infer_schema_versions(self.record_schema(), lines, file_observation)
        if len(versions) > 1:
            # The optimizer cannot see a micro-batch's source files, so re-read them to let the run filter prune files.
            lines = landing.reopen(file_observation.get["paths"])
        for start, end in pairwise([*versions, datetime.max]):
            yield self._parsed(
                lines.filter(f"{ts} >= {sql_time(start)} AND {ts} < {sql_time(end)}"),
                versions[start],
            )
        for schema in versions.values():
            self._schemas.save(schema)

    def _parsed(self, lines: DataFrame, schema: StructType) -> DataFrame:
        parsed = parse_lines(lines, schema).withColumn(
            "parsed", col("parsed").cast(self.column_schema(schema))
        )
        rescued_expr = "IF(fault IS NULL, NULL, line_text) AS _rescued_data"
        loaded_at_expr = f"{sql_time(utc_now())} AS loaded_at"
        return parsed.selectExpr(
            "parsed.*",
            "provenance.*",
            "run_ts",
            loaded_at_expr,
            "source_file",
            rescued_expr,
        )

    def _folder(self, load_id: str) -> str:
        return f"{self.lake.location(self._table)}/load_id={load_id}"

    def _is_loaded(self, load_id: str) -> bool:
        return files.exists(self.lake.spark, self._folder(load_id))

    def _write(self, batches: Iterable[DataFrame], load_id: str) -> None:
        """Write ``batches`` as one atomic load, computing the ``league_bits`` partition value during the write."""
        spark, league_bits = self.lake.spark, 0
        with files.appearing_at(spark, self._folder(load_id)) as staging_dir:
            for batch in batches:
                observed_df, observation = observe_metrics(
                    batch, {"bits": _LEAGUE_BITMASK}
                )
                observed_df.write.save(
                    f"{staging_dir}/rows", self.lake.file_format, "append"
                )
                league_bits |= observation.get["bits"]
            files.move(
                spark, f"{staging_dir}/rows", f"{staging_dir}/league_bits={league_bits}"
            )
