"""Call the live API from Spark tasks under a shared rate limit.

These DataFrames send their requests every time they are evaluated. ``RequestLog`` evaluates and persists them once.
"""

from __future__ import annotations

import json
import math
import sys
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from itertools import islice
from typing import Any
from urllib import parse, request
from urllib.error import HTTPError

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scoutlake.sources.responses import PAGE_CAP_MESSAGE

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes an endpoint (leagues, teams or players) and its parameters, and returns the response body.
Fetch = Callable[[str, Mapping[str, Any]], str | None]

# API rate limits per account.
REQUESTS_PER_DAY = 100
REQUESTS_PER_MINUTE = 10

_ROWS_PER_BATCH = 256
_AUTH_ERROR_CODES = (401, 403)
# Approximate amount by which time.sleep overshoots the requested duration.
_SLEEP_OVERSHOOT_SECONDS = 2.5e-4
# Columns logged for each attempt. next_page is the page to request next, or null if there is none.
_ATTEMPT_SCHEMA = (
    "request_id bigint, requested_at timestamp_ntz, body string, failure string, refused boolean, given_up boolean, "
    "page int, next_page int, pages_expected bigint"
)


@dataclass(frozen=True)
class Pace:
    """Rate limit and retry settings for an account. The defaults stay within 10 requests per minute and 100 per day.

    Responses are persisted in batches of ``rows_per_wave`` lookups or teams; increase it for larger quotas.
    """

    seconds_per_request: float = 7.0
    seconds_before_retry: float = 15.0
    max_retries: int = 3
    workers: int = 4
    requests_per_day: int | None = REQUESTS_PER_DAY
    rows_per_wave: int = 8
    account_id: int = 1


@dataclass(frozen=True)
class RequestContext:
    """State shared by a batch's workers: IDs starting at ``next_request_id`` and the remaining quota, ``allowance``."""

    fetch: Fetch
    pace: Pace
    next_request_id: int = 1
    allowance: int | None = None


class RateLimitedClient:
    """API client that enforces one worker's share of the rate limit.

    Wall-clock time is divided into slots assigned round-robin, and each worker sends only in its own slots. The global
    rate therefore holds without coordination, regardless of when tasks start or restart. Request IDs and quota are
    assigned the same way. A worker stops sending when its quota share is exhausted or authentication fails.
    """

    def __init__(self, access: RequestContext, worker_id: int):
        self._access = access
        self._pace = access.pace
        self._worker = worker_id
        self._last_turn = -1
        self._ticket = worker_id
        self._refused = False

    def ask(self, endpoint: str, parameters: Mapping[str, Any]) -> list[dict[str, Any]]:
        """Send a request until the response is final or retries are exhausted, and return all attempts."""
        attempts: list[dict[str, Any]] = []
        while self._may_send() and not (
            attempts and (attempts[-1]["given_up"] or attempts[-1]["next_page"] is None)
        ):
            if attempts:
                _wait_until(time.time() + self._pace.seconds_before_retry)
            attempt = self._attempt(endpoint, parameters)
            is_final = _is_final_response(attempt["answer"])
            retries_exhausted = not is_final and len(attempts) == self._pace.max_retries
            attempts.append(
                attempt
                | {
                    "next_page": None if is_final else parameters.get("page", 1),
                    "given_up": retries_exhausted,
                }
            )
        return attempts

    def roster(
        self, team_id: int, season: str, next_page: int = 1, pages_expected: int = 1
    ) -> Iterator[dict[str, Any]]:
        """Fetch a team's pages from ``next_page`` up to the total reported by page 1, yielding every attempt."""
        while attempts := self.ask(
            "players", {"team": team_id, "season": season, "page": (page := next_page)}
        ):
            response = attempts[-1]["answer"]
            if response is not None and not _has_errors(response):
                pages_expected = (
                    _get_total_pages(response) if page == 1 else pages_expected
                )
                attempts[-1]["next_page"] = page + 1 if page < pages_expected else None
            yield from (
                attempt | {"page": page, "pages_expected": pages_expected}
                for attempt in attempts
            )
            if (next_page := attempts[-1]["next_page"]) != page + 1:
                return

    def _may_send(self) -> bool:
        return not self._refused and (
            self._access.allowance is None or self._ticket < self._access.allowance
        )

    def _attempt(self, endpoint: str, parameters: Mapping[str, Any]) -> dict[str, Any]:
        self._wait_for_turn()
        request_id, self._ticket = (
            self._access.next_request_id + self._ticket,
            self._ticket + self._pace.workers,
        )
        metadata = {
            "request_id": request_id,
            "requested_at": datetime.now(UTC).replace(tzinfo=None),
        }
        try:
            body, failure = self._access.fetch(endpoint, parameters), None
        except (OSError, HTTPException) as error:
            body, failure = None, f"{type(error).__name__}: {error}"
            self._refused = (
                isinstance(error, HTTPError) and error.code in _AUTH_ERROR_CODES
            )
        return metadata | {
            "body": body,
            "answer": _parse_json_object(body),
            "failure": failure,
            "refused": self._refused,
        }

    def _wait_for_turn(self) -> None:
        slot_seconds = self._pace.seconds_per_request
        num_workers = self._pace.workers
        if slot_seconds > 0:
            now = time.time()
            self._last_turn = max(
                self._last_turn + 1,
                math.ceil((now / slot_seconds - self._worker) / num_workers),
            )
            _wait_until((self._last_turn * num_workers + self._worker) * slot_seconds)


def http_fetch(
    base_url: str, headers: Mapping[str, str], timeout: float = 30.0
) -> Fetch:
    """Return a ``Fetch`` that sends GET requests to ``<base_url>/<endpoint>``."""

    def fetch(endpoint: str, parameters: Mapping[str, Any]) -> str:
        url = f"{base_url.rstrip('/')}/{endpoint}?{parse.urlencode(parameters)}"
        with request.urlopen(
            request.Request(url, headers=dict(headers)), timeout=timeout
        ) as response:
            return response.read().decode(errors="replace")

    return fetch


def lookup_scan(
    rows: DataFrame,
    access: RequestContext,
    endpoint: str,
    parameters: Mapping[str, str],
) -> DataFrame:
    """Call ``endpoint`` for each row and return every attempt. ``parameters`` maps query parameters to columns."""

    def fetch_lookup(
        client: RateLimitedClient, row: dict[str, Any]
    ) -> list[dict[str, Any]]:
        return client.ask(
            endpoint, {name: row[column] for name, column in parameters.items()}
        )

    return _distribute_requests(rows, fetch_lookup, access)


def paged_scan(teams: DataFrame, access: RequestContext) -> DataFrame:
    """Fetch the roster for each row's ``team_id`` and ``season``, and return every request with its response.

    An optional ``resume`` column sets the starting page. A team that exhausts its retries is skipped without affecting
    the others. ``read_rosters`` derives each team's outcome and accepted pages from the resulting log.
    """

    def fetch_roster(
        client: RateLimitedClient, row: dict[str, Any]
    ) -> Iterator[dict[str, Any]]:
        return client.roster(row["team_id"], row["season"], **(row.get("resume") or {}))

    return _distribute_requests(teams, fetch_roster, access)


def _distribute_requests(
    rows: DataFrame, request_fn: Callable, access: RequestContext
) -> DataFrame:
    """Distribute a batch's rows round-robin, starting at worker 0 because it is the first to be allocated quota."""
    schema = StructType(rows.schema.fields + StructType.fromDDL(_ATTEMPT_SCHEMA).fields)
    arrow_schema = to_arrow_schema(schema)
    num_workers = access.pace.workers

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        client = RateLimitedClient(access, TaskContext.get().partitionId())
        input_rows = (row for batch in batches for row in batch.to_pylist())
        log_rows = (
            row | attempt for row in input_rows for attempt in request_fn(client, row)
        )
        while chunk := list(islice(log_rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    assigned_df = rows.selectExpr(
        "*",
        f"int(monotonically_increasing_id() % {1 << 33} % {num_workers}) AS _worker",
    )
    return (
        assigned_df.repartitionById(num_workers, "_worker")
        .drop("_worker")
        .mapInArrow(process_partition, schema)
    )


def _wait_until(deadline: float) -> None:
    """Sleep until ``deadline``. Busy-wait for very short delays, where oversleeping would miss several time slots."""
    while (remaining := deadline - time.time()) > 0:
        if remaining > _SLEEP_OVERSHOOT_SECONDS:
            time.sleep(remaining)


def _parse_json_object(body: str | None) -> dict[str, Any] | None:
    try:
        value = json.loads(body or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _has_errors(answer: Mapping[str, Any]) -> bool:
    return answer.get("errors") not in (None, "", [], {})


def _is_final_response(answer: Mapping[str, Any] | None) -> bool:
    return answer is not None and (
        not _has_errors(answer) or PAGE_CAP_MESSAGE in json.dumps(answer["errors"])
    )


def _get_total_pages(answer: Mapping[str, Any]) -> int:
    paging = answer.get("paging")
    total = paging.get("total") if isinstance(paging, dict) else None
    return total if isinstance(total, int) and 0 < total < 2**63 else 1
