"""Resumable, multi-day roster extraction within each account's daily request quota."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scoutlake.checkpoints import materialize, materialize_with_count
from scoutlake.operators.joins import join_on
from scoutlake.operators.ranking import with_running_total
from scoutlake.operators.summaries import grouped_summary
from scoutlake.sources.dataset import Source, read_table
from scoutlake.sources.lakehouse import AUDIT, BRONZE, Lakehouse, Table
from scoutlake.sources.paging import read_rosters
from scoutlake.sources.service import REQUESTS_PER_DAY

log = logging.getLogger(__name__)

QUOTA_PAGES = Table(
    BRONZE,
    "pages_within_quota",
    "The accepted pages, by the start that fetched them.",
    ("start_no",),
)
REQUEST_USAGE = Table(
    AUDIT, "spent_requests", "How many requests each account has sent since day 1."
)
PENDING_TEAMS = Table(
    AUDIT,
    "teams_left",
    "The teams that were left each time a quota was spent, up to which day.",
)

_LOOKUPS_PER_RUN = 2
_TEAM_KEY = ["run_id", "team_id"]
_USAGE_SCHEMA = "account_id bigint, spent bigint, start_no int"


def extract_within_quota(
    spark: SparkSession,
    data_dir: Source,
    per_day: int = REQUESTS_PER_DAY,
    through_day: int | None = None,
    lake: Lakehouse | None = None,
) -> DataFrame:
    """Extract rosters within ``per_day`` requests per account per day, and report the days each team was fetched.

    Each account processes runs and teams in ascending id order, and each run begins with two lookup requests. A
    running request total determines each request's day, so all accounts and days are computed in a single pass.

    Each invocation runs to the end of ``through_day``, or to completion, and returns the teams finished by then.
    It writes only pages not covered by earlier invocations, along with updated usage and pending teams, so it can
    resume without losing data or refetching pages. Runs with higher ids may be added between invocations.
    """
    lake = lake or Lakehouse.scratch(spark)
    lake.recover(QUOTA_PAGES, REQUEST_USAGE)
    responses_df = read_table(spark, data_dir, "player_pages")
    rosters = read_rosters(responses_df)
    runs_df = grouped_summary(
        responses_df, ["run_id"], {"account_id": "min_by(account_id, request_id)"}
    )
    lookups_df = runs_df.selectExpr("*", f"{_LOOKUPS_PER_RUN}L AS requests")
    requests_df = join_on(rosters.asked, runs_df, ["run_id"]).unionByName(
        lookups_df, allowMissingColumns=True
    )
    requests_df, row_count = materialize_with_count(requests_df)
    requests_df = materialize(
        with_running_total(
            requests_df,
            [*_TEAM_KEY, "page"],
            "requests",
            ["account_id"],
            "sent",
            row_count=row_count,
        )
    )

    is_within_quota = (
        "true" if through_day is None else f"sent <= {through_day * per_day}"
    )
    teams_df = rosters.outcomes.join(
        grouped_summary(requests_df, [*_TEAM_KEY, "account_id"], {"sent": "max(sent)"}),
        _TEAM_KEY,
    )
    teams_df = materialize(
        teams_df.selectExpr(
            "*",
            f"IF(requests > 0, int((sent - requests) DIV {per_day}) + 1, NULL) AS first_day",
            f"IF(requests > 0, int((sent - 1) DIV {per_day}) + 1, NULL) AS last_day",
            f"IF(requests > 0, int(pmod(-sent, {per_day})), NULL) AS quota_left",
        )
    )

    previous_usage_df = lake.read(REQUEST_USAGE, StructType.fromDDL(_USAGE_SCHEMA))
    invocation_number = previous_usage_df.selectExpr(
        "coalesce(max(start_no), 0) + 1"
    ).first()[0]
    new_requests_df = join_on(
        requests_df, previous_usage_df, ["account_id"], "left"
    ).filter(f"sent > coalesce(spent, 0) AND {is_within_quota}")
    new_pages_df = rosters.accepted_pages.join(
        new_requests_df.select(*_TEAM_KEY, "page"), [*_TEAM_KEY, "page"], "semi"
    )
    day_limit = "NULL" if through_day is None else through_day
    usage_df = requests_df.selectExpr(
        "account_id", f"least(sent, {day_limit} * {per_day}L) AS spent"
    ).union(previous_usage_df.drop("start_no"))
    carryover_teams_df = teams_df.filter("last_day > 1").selectExpr(
        "account_id",
        *_TEAM_KEY,
        f"least(last_day - 1, {day_limit}) AS left_through_day",
        f"{is_within_quota} AS finished",
    )
    with lake.replacing() as replacement:
        replacement.partitions(
            new_pages_df.selectExpr("*", f"{invocation_number} AS start_no"),
            QUOTA_PAGES,
        )
        usage_aggs = {"spent": "max(spent)", "start_no": str(invocation_number)}
        replacement.table(
            grouped_summary(usage_df, ["account_id"], usage_aggs), REQUEST_USAGE
        )
        replacement.table(carryover_teams_df, PENDING_TEAMS)
    if pending_count := lake.read(PENDING_TEAMS).filter("NOT finished").count():
        log.warning(
            "The quota is spent with %d teams left, see %s.",
            pending_count,
            lake.identifier(PENDING_TEAMS),
        )

    output_columns = [
        "account_id",
        "outcome",
        "pages_read",
        "requests",
        "records",
        "first_day",
        "last_day",
        "quota_left",
    ]
    return teams_df.filter(f"{is_within_quota} OR requests = 0").select(
        *_TEAM_KEY, *output_columns
    )
