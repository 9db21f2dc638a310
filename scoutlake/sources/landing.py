"""Landing zone of immutable JSON Lines files."""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, from_json, instr, length, lit, when

from scoutlake.checkpoints import materialize_with_count, materialize_with_metrics
from scoutlake.functions.columns import cast_numeric
from scoutlake.functions.json import extract_array_elements
from scoutlake.functions.sql import sql_text
from scoutlake.functions.times import format_stamp, parse_stamp
from scoutlake.operators.joins import broadcast_if_small
from scoutlake.operators.ranking import with_running_total
from scoutlake.sources import files
from scoutlake.sources.lakehouse import Lakehouse

# Schema of the provenance metadata in each record's envelope.
PROVENANCE_SCHEMA = "record_id bigint, run_id bigint, roster_team_id bigint, roster_season int, page int"

_ORIGIN_KEY = ["origin", "run_ts"]
_PAGE_KEY = ["run_id", "team_id", "page"]
_MANIFEST_PATH = "_manifest/origins"
_BEFORE_PROVENANCE = '{"_provenance":'
_BEFORE_RECORD = ',"_record":'
_IDS_PER_DELIVERY = 1 << 42


class LandingZone:
    """Append-only store of JSON lines, consolidated into a small number of files.

    Layout: ``<name>/delivery-<n>-<first run>-<last run>/run_stamp=<yyyyMMdd_HHmmss>/``.

    Each delivery is written to a hidden directory and renamed on completion, so readers never see a partial write.
    Its manifest lists the source pages or files, which later deliveries skip, making writes idempotent.
    """

    def __init__(self, lake: Lakehouse, name: str = "landing"):
        self._spark = lake.spark
        self.folder = lake.path(name)
        files.make_folder(self._spark, self.folder)

    def land_pages(self, pages: DataFrame, envelopes: bool = True) -> None:
        """Write one line per element of the ``response`` array in each stored, accepted page.

        A file holds many pages, so its name does not identify a record's source. Each record is therefore wrapped in
        an envelope with the ``PROVENANCE_SCHEMA`` fields. ``record_id`` increases by delivery, then by run, team, page
        and position in the page. Pass ``envelopes=False`` to write unwrapped records for other consumers.
        """
        deliveries = self._deliveries()
        lines_sql = extract_array_elements("body", "response")
        if envelopes:
            page_sizes, page_count = materialize_with_count(
                pages.select(*_PAGE_KEY, "records")
            )
            offsets = with_running_total(
                page_sizes,
                _PAGE_KEY,
                "records",
                name="last_record",
                row_count=page_count,
            )
            pages = pages.join(
                broadcast_if_small(offsets.drop("records"), page_count), _PAGE_KEY
            )
            first_id = _next_delivery_number(deliveries) * _IDS_PER_DELIVERY
            provenance = f"""struct({first_id} + last_record - records + place AS record_id,
                run_id, team_id AS roster_team_id, {cast_numeric("season")} AS roster_season, page)"""
            parts = f"{sql_text(_BEFORE_PROVENANCE)}, to_json({provenance}), {sql_text(_BEFORE_RECORD)}, line, '}}'"
            lines_sql = f"transform({lines_sql}, (line, place) -> concat({parts}))"
        origin_sql = f"concat_ws('/', {', '.join(_PAGE_KEY)}) AS origin"
        self._deliver(
            pages.selectExpr(origin_sql, "run_ts", f"{lines_sql} AS lines"), deliveries
        )

    def land_lines(self, lines: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Write the ``line_text`` of complete source files, identified by ``file_path``, without modification.

        The delivery is partitioned by the ``partition_by`` columns.
        """
        df = lines.selectExpr(
            "file_path AS origin", "run_ts", "array(line_text) AS lines", *partition_by
        )
        self._deliver(df, self._deliveries(), partition_by)

    def read(self, paths: Sequence[str] = ()) -> DataFrame:
        """Read ``paths`` (default: all files) as ``run_ts``, ``source_file``, ``provenance`` and ``line_text``."""
        return _with_lineage(
            self._spark.read.text(list(paths) or self.folder, recursiveFileLookup=True)
        )

    def reopen(self, source_files: Sequence[str]) -> DataFrame:
        """Read the given ``source_file`` URIs, escaping any glob characters in their paths."""
        return self.read(
            [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in source_files]
        )

    def stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Read the landing zone as a file stream with the same columns as ``read``."""
        reader = self._spark.readStream
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        return _with_lineage(reader.text(self.folder, recursiveFileLookup=True))

    def _deliveries(self) -> list[list[str]]:
        """List the delivery directory names, each split into its components."""
        return [
            name.split("-")
            for name in files.list_names(self._spark, self.folder)
            if name.startswith("delivery-")
        ]

    def _deliver(
        self,
        df: DataFrame,
        deliveries: list[list[str]],
        partition_by: Sequence[str] = (),
    ) -> None:
        agg_exprs = {
            "origins": "count(*)",
            "first": format_stamp("min(run_ts)"),
            "last": format_stamp("max(run_ts)"),
        }
        origins, metrics = materialize_with_metrics(
            df.select(*_ORIGIN_KEY).distinct(), agg_exprs
        )
        if not metrics["origins"]:
            return
        # Only deliveries with an overlapping run range can contain duplicates, so prune by directory name.
        overlapping = [
            name
            for name in deliveries
            if name[2] <= metrics["last"] and name[3] >= metrics["first"]
        ]
        if overlapping:
            manifests = [
                f"{self.folder}/{'-'.join(name)}/{_MANIFEST_PATH}"
                for name in overlapping
            ]
            existing_origins = self._spark.read.schema(origins.schema).parquet(
                *manifests
            )
            duplicates, duplicate_count = materialize_with_count(
                origins.join(existing_origins, _ORIGIN_KEY, "semi")
            )
            if duplicate_count == metrics["origins"]:
                return
            if duplicate_count:
                df, origins = (
                    frame.join(duplicates, _ORIGIN_KEY, "anti")
                    for frame in (df, origins)
                )

        name = f"delivery-{_next_delivery_number(deliveries):08d}-{metrics['first']}-{metrics['last']}"
        lines = df.selectExpr(
            *partition_by,
            f"{format_stamp('run_ts')} AS run_stamp",
            "explode_outer(lines) AS line",
        )
        with files.appearing_at(self._spark, f"{self.folder}/{name}") as staging_dir:
            lines.filter("line IS NOT NULL").write.partitionBy(
                *partition_by, "run_stamp"
            ).text(staging_dir)
            origins.write.parquet(f"{staging_dir}/{_MANIFEST_PATH}")


def _next_delivery_number(deliveries: list[list[str]]) -> int:
    return int(deliveries[-1][1]) + 1 if deliveries else 1


def _with_lineage(text_df: DataFrame) -> DataFrame:
    timestamp_sql = (
        r"regexp_extract(_metadata.file_path, r'(\d{8}_\d{6}(\.\d+)?)(/[^/]*|\.json)$')"
    )
    line = col("value")
    split_pos = when(
        line.startswith(_BEFORE_PROVENANCE) & line.endswith("}"),
        instr(line, _BEFORE_RECORD),
    )
    provenance = line.substr(
        lit(len(_BEFORE_PROVENANCE) + 1), split_pos - len(_BEFORE_PROVENANCE) - 1
    )
    record = line.substr(
        split_pos + len(_BEFORE_RECORD), length(line) - split_pos - len(_BEFORE_RECORD)
    )
    return text_df.select(
        expr(f"{parse_stamp(timestamp_sql)} AS run_ts"),
        col("_metadata.file_path").alias("source_file"),
        when(split_pos > 0, from_json(provenance, PROVENANCE_SCHEMA)).alias(
            "provenance"
        ),
        when(split_pos > 0, record).otherwise(line).alias("line_text"),
    )
