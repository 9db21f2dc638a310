"""Persistent log of all live API requests. The quota is limited, so completed requests are not sent again."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame

from scoutlake.checkpoints import (
    materialize_with_count,
    materialize_parquet_with_count,
    observe_metrics,
)
from scoutlake.functions.sql import sql_name
from scoutlake.functions.times import utc_now
from scoutlake.operators.dedup import dedup_by_key
from scoutlake.operators.ranking import rank_rows
from scoutlake.sources.lakehouse import BRONZE, Lakehouse, Table
from scoutlake.sources.service import (
    RequestContext,
    Fetch,
    Pace,
    lookup_scan,
    paged_scan,
)

LEAGUE_LOOKUPS = Table(
    BRONZE, "league_lookups", "Every league lookup sent to the live service.", ("day",)
)
TEAM_LOOKUPS = Table(
    BRONZE, "team_lookups", "Every team lookup sent to the live service.", ("day",)
)
PAGE_REQUESTS = Table(
    BRONZE, "player_pages", "Every page request sent to the live service.", ("day",)
)

_MAX_ITEMS_IN_ERROR = 100


class ServiceError(RuntimeError):
    """Raised when the API is unavailable or cannot be accessed."""


class QuotaExhaustedError(ServiceError):
    """Raised when the daily quota is exhausted. Responses so far are persisted; repeat the call to resume."""


class RequestLog:
    """Sends and persists one account's requests in batches of ``rate_limits.rows_per_wave`` lookups or teams.

    Pending work is derived from the logged responses, so a restarted extraction resumes where it stopped, and a failed
    task repeats only its partition of one batch. Request IDs and daily quota usage are also recovered from the log.
    Batches are planned once and replanned only when quota runs out, so the cost per batch does not grow with the log.
    """

    def __init__(self, lake: Lakehouse, fetch: Fetch, rate_limits: Pace):
        self._lake = lake
        self._fetch = fetch
        self._pace = rate_limits

    def look_up(
        self,
        runs: DataFrame,
        endpoint: str,
        parameters: Mapping[str, str],
        log_table: Table,
    ) -> DataFrame:
        """Send pending lookups and join each run to its latest response ``body``. Raise if a lookup got no response."""
        self._send(
            runs,
            ["run_id"],
            log_table,
            partial(lookup_scan, endpoint=endpoint, parameters=parameters),
        )
        latest_attempts = dedup_by_key(
            self._lake.read(log_table).join(runs.select("run_id"), "run_id", "semi"),
            ["run_id"],
            ["request_id"],
        )
        if (
            failed_lookup := latest_attempts.filter("body IS NULL")
            .select("run_id", "failure")
            .first()
        ):
            raise ServiceError(
                f"The service did not answer the {endpoint} lookup of run {failed_lookup[0]}: {failed_lookup[1]}"
            )
        return runs.join(latest_attempts.select("run_id", "body"), "run_id")

    def read_pages(self, teams: DataFrame) -> DataFrame:
        """Fetch any pending roster pages for ``teams`` and return all of their logged page requests."""
        self._send(teams, ["run_id", "team_id"], PAGE_REQUESTS, paged_scan)
        return self._lake.read(PAGE_REQUESTS).join(
            teams.select("run_id", "team_id"), ["run_id", "team_id"], "semi"
        )

    def _send(
        self,
        input_df: DataFrame,
        key: Sequence[str],
        log_table: Table,
        scan: Callable[..., DataFrame],
    ) -> None:
        access = self._access()
        start_request_id = access.next_request_id
        input_df = input_df.selectExpr("*", f"{self._pace.account_id}L AS account_id")

        def build_log_df(df: DataFrame) -> DataFrame:
            return (
                scan(df, access)
                .drop("resume")
                .selectExpr("*", "date(requested_at) AS day")
            )

        schema = build_log_df(input_df).schema
        while True:
            prior_attempts = self._lake.read(log_table, schema).join(
                input_df.select(*key), key, "semi"
            )
            progress = dedup_by_key(prior_attempts, key, ["request_id"]).selectExpr(
                *key,
                "struct(next_page, pages_expected) AS resume",
                f"next_page IS NULL OR (given_up AND request_id >= {start_request_id}) AS settled",
            )
            pending_df, pending_count = materialize_with_count(
                input_df.join(progress, key, "left")
                .filter("settled IS NOT TRUE")
                .drop("settled")
            )
            if not pending_count:
                return
            if access.allowance == 0:
                pending_keys = (
                    pending_df.select(*key).orderBy(*key).take(_MAX_ITEMS_IN_ERROR)
                )
                keys_text = "; ".join("/".join(map(str, row)) for row in pending_keys)
                raise QuotaExhaustedError(
                    f"Today's requests are spent. {pending_count} left, by {'/'.join(key)}: {keys_text}"
                )
            for batch in self._waves(pending_df, pending_count, key):
                access, quota_reached = self._store(
                    build_log_df(batch), log_table, access
                )
                if quota_reached:
                    break
            else:
                return

    def _waves(
        self, pending_df: DataFrame, pending_count: int, key: Sequence[str]
    ) -> Iterator[DataFrame]:
        """Yield batches of rows in key order. The rows are materialized so that each batch reads only its own."""
        batch_size = self._pace.rows_per_wave
        batched_df = rank_rows(
            pending_df, key, name="_from_end", row_count=pending_count
        ).selectExpr(
            "* EXCEPT (_from_end)",
            f"({pending_count} - _from_end) DIV {batch_size} AS _wave",
        )
        materialized_df, _ = materialize_parquet_with_count(
            batched_df.repartition("_wave").sortWithinPartitions("_wave", *key)
        )
        for batch_id in range((pending_count - 1) // batch_size + 1):
            yield materialized_df.filter(f"_wave = {batch_id}").select(
                *map(sql_name, pending_df.columns)
            )

    def _store(
        self, attempts: DataFrame, log_table: Table, access: RequestContext
    ) -> tuple[RequestContext, bool]:
        """Send and log one batch. Return the next request context and whether any worker exhausted its quota share."""
        agg_exprs = {
            "refusal": "max(IF(refused, failure, NULL))",
            "last_id": "max(request_id)",
        }
        responses, observation = observe_metrics(attempts, agg_exprs)
        self._lake.append(responses, log_table)
        if auth_error := observation.get["refusal"]:
            raise ServiceError(
                f"The service refused the access key ({auth_error}). Check the key and its header."
            )
        if (last_id := observation.get["last_id"]) is None:
            return access, False
        next_offset = last_id - access.next_request_id + self._pace.workers
        quota_reached = access.allowance is not None and next_offset >= access.allowance
        remaining_quota = self._allowance()
        return (
            replace(access, next_request_id=last_id + 1, allowance=remaining_quota),
            quota_reached or remaining_quota == 0,
        )

    def _access(self) -> RequestContext:
        return RequestContext(
            self._fetch,
            self._pace,
            self._over_logs("max(request_id)") + 1,
            self._allowance(),
        )

    def _allowance(self) -> int | None:
        if self._pace.requests_per_day is None:
            return None
        today_filter = (
            f"day = DATE '{utc_now().date()}' AND account_id = {self._pace.account_id}"
        )
        return max(
            self._pace.requests_per_day - self._over_logs("count(*)", today_filter), 0
        )

    def _over_logs(self, agg_expr: str, condition: str = "true") -> int:
        log_dfs = [
            self._lake.read(table)
            for table in (LEAGUE_LOOKUPS, TEAM_LOOKUPS, PAGE_REQUESTS)
            if self._lake.exists(table)
        ]
        if not log_dfs:
            return 0
        requests_df = reduce(
            DataFrame.union,
            (df.select("request_id", "account_id", "day") for df in log_dfs),
        )
        return requests_df.filter(condition).selectExpr(agg_expr).first()[0] or 0
