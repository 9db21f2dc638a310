"""Landing and bronze storage partitioned by league and season, so each can be loaded or read independently."""

from __future__ import annotations

import uuid
from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from scoutlake.functions.sql import sql_text
from scoutlake.session import create_local_df
from scoutlake.sources.bronze import BronzeTable
from scoutlake.sources.lakehouse import AUDIT, BRONZE, Lakehouse, Table
from scoutlake.sources.landing import LandingZone

BRONZE_BY_LEAGUE = Table(
    BRONZE,
    "raw_players_by_league",
    "Landed records, by the league and season fetched.",
    ("league_season", "load_id"),
)
LOADED_FILES = Table(
    AUDIT,
    "files_loaded_by_league",
    "The files that are in raw_players_by_league.",
    ("load_id",),
)

# A landed file's parent folder (e.g. serie_a_2024) identifies the league and season its run fetched.
PARENT_FOLDER_SQL = r"regexp_extract(file_path, r'(?s)^(.*)/')"

_LEAGUE_SEASON_SQL = (
    "regexp_extract(source_file, '.*/league_season=([^/]*)') AS league_season"
)
_LOADED_FILES_SCHEMA = "source_file string, load_id string"


def league_season(folder_sql: str) -> str:
    """Build the SQL for a folder's partition value: a readable, path-safe slug plus a hash to avoid collisions."""
    return f"concat(left(regexp_replace(lower({folder_sql}), '[^a-z0-9]', '_'), 40), '_', left(sha2({folder_sql}, 256), 16))"


class LeagueSeasonStore:
    """A landing zone and a bronze table, both partitioned by league and season.

    A streaming checkpoint cannot leave selected files pending, so loaded files are tracked in an audit table instead.
    The audit entries and bronze rows are committed together, so an interrupted job never loads a file twice.
    """

    def __init__(self, lake: Lakehouse):
        self._lake = lake
        self._landing = LandingZone(lake, "landing_by_league")
        self._bronze = BronzeTable(lake, BRONZE_BY_LEAGUE)

    def land(self, lines: DataFrame) -> None:
        """Write the lines of complete source files to the landing zone, partitioned by league and season."""
        self._landing.land_lines(
            lines.selectExpr(
                "*", f"{league_season(PARENT_FOLDER_SQL)} AS league_season"
            ),
            ["league_season"],
        )

    def load(
        self, folders: Collection[str] | None = None, files_per_load: int = 10_000
    ) -> list[str]:
        """Load pending files for ``folders`` (default: all) into bronze and return the new ``load_id`` values.

        Other files are listed but not opened.
        """
        spark, load_ids = self._lake.spark, []
        self._lake.recover(BRONZE_BY_LEAGUE, LOADED_FILES)
        landed_files = spark.read.load(
            self._landing.folder, "binaryFile", recursiveFileLookup=True
        ).selectExpr(
            "_metadata.file_path AS source_file",
            _LEAGUE_SEASON_SQL,
        )
        while True:
            loaded_files = self._lake.read(
                LOADED_FILES, StructType.fromDDL(_LOADED_FILES_SCHEMA)
            )
            pending = (
                landed_files.filter(_league_season_filter(folders))
                .join(loaded_files, "source_file", "anti")
                .take(files_per_load)
            )
            if not pending:
                return load_ids
            load_id, paths = f"load-{uuid.uuid4().hex}", [
                row.source_file for row in pending
            ]
            bronze_df = self._bronze.rows_of(
                self._landing.read([unquote(path) for path in paths])
            ).selectExpr("*", _LEAGUE_SEASON_SQL, f"'{load_id}' AS load_id")
            with self._lake.replacing() as replacement:
                replacement.partitions(bronze_df, BRONZE_BY_LEAGUE)
                replacement.partitions(
                    create_local_df(
                        spark, [(path, load_id) for path in paths], _LOADED_FILES_SCHEMA
                    ),
                    LOADED_FILES,
                )
            load_ids.append(load_id)
            # The directory is listed only once, so a partial batch means no files are left pending.
            if len(pending) < files_per_load:
                return load_ids

    def read(self, folders: Collection[str] | None = None) -> DataFrame:
        """Read the bronze records for ``folders`` (default: all), pruning other partitions."""
        return self._bronze.read().filter(_league_season_filter(folders))


def _league_season_filter(folders: Collection[str] | None) -> str:
    if folders is None:
        return "true"
    return f"league_season IN ({', '.join(league_season(sql_text(folder)) for folder in folders) or 'NULL'})"
