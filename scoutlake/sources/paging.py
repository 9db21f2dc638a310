"""Reconstruct each team's roster from a log of paginated requests.

A roster spans page 1 through the page total reported by the accepted first page. A page is retried after a
transient error or a malformed response. A team ends as ``capped`` if it hits the page limit, or ``failed`` if a
page never gets a valid response. In both cases the preceding pages are retained.

The rules use aggregations and joins rather than a per-team loop, so work stays distributed even when requests
are heavily skewed towards one team or page. Response bodies are excluded from those steps.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from scoutlake.checkpoints import materialize
from scoutlake.operators.dedup import dedup_by_key
from scoutlake.operators.joins import join_on, with_group_aggregates
from scoutlake.operators.summaries import grouped_summary
from scoutlake.sources.responses import IS_ACCEPTED, IS_RETRYABLE, classify_responses

_TEAM_KEY = ["run_id", "team_id"]
_PAGE_KEY = [*_TEAM_KEY, "page"]


class RosterResults(NamedTuple):
    """Outcomes per run and team, deduplicated accepted responses, and request counts per page."""

    outcomes: DataFrame
    accepted_pages: DataFrame
    asked: DataFrame


def read_rosters(pages: DataFrame, teams: DataFrame | None = None) -> RosterResults:
    """Apply the pagination rules to logged responses in ``request_id`` order.

    If given, ``teams`` restricts the result to those teams and must not contain duplicates.
    """
    responses = classify_responses(
        pages.select("request_id", *_PAGE_KEY, "body")
    ).distinct()
    if teams is not None:
        responses = join_on(responses, teams.select(_TEAM_KEY), _TEAM_KEY)
    responses = materialize(responses)
    page_outcomes = materialize(_compute_page_outcomes(responses))
    page_bounds = {
        "pages_expected": "greatest(max(paging_total) FILTER (WHERE page = 1), 1L)",
        "first_gap": "min(page) FILTER (WHERE request_id IS NULL)",
    }
    requested_pages = with_group_aggregates(
        page_outcomes, _TEAM_KEY, page_bounds
    ).filter("page <= least(pages_expected, first_gap)")
    agg_exprs = {
        "outcome": """CASE WHEN any(capped) THEN 'capped' WHEN any(request_id IS NULL) THEN 'failed'
                           ELSE 'complete' END""",
        "pages_expected": "max(pages_expected)",
        "pages_read": "count(request_id)",
        "requests": "sum(requests)",
        "records": "coalesce(sum(records), 0)",
    }
    request_key = ["request_id", "run_id"]
    accepted_pages = dedup_by_key(pages, request_key).join(
        requested_pages.select(*request_key, "records"), request_key
    )
    return RosterResults(
        grouped_summary(requested_pages, _TEAM_KEY, agg_exprs),
        accepted_pages,
        requested_pages.select(*_PAGE_KEY, "requests"),
    )


def _compute_page_outcomes(responses: DataFrame) -> DataFrame:
    """Compute each page's request count and the ``request_id`` of its accepted response, if any.

    Page 1 and every page following a logged page get a row even without responses, since pagination may stop there.
    """
    terminal_requests = grouped_summary(
        responses.filter(f"NOT {IS_RETRYABLE}"),
        _PAGE_KEY,
        {"settled_by": "min(request_id)"},
    )
    attempts = join_on(responses, terminal_requests, _PAGE_KEY, "left").filter(
        "settled_by IS NULL OR request_id <= settled_by"
    )
    candidate_pages = responses.selectExpr(
        *_TEAM_KEY, "explode(array(1L, page + 1L)) AS page"
    )
    agg_exprs = {
        "requests": "count(request_id)",
        "records": "sum(records)",
        "capped": "any(page_class = 'hard_limit')",
        "paging_total": f"max(paging_total) FILTER (WHERE {IS_ACCEPTED})",
        "request_id": f"max(request_id) FILTER (WHERE {IS_ACCEPTED})",
    }
    return grouped_summary(
        attempts.unionByName(candidate_pages, allowMissingColumns=True).filter(
            "page >= 1"
        ),
        _PAGE_KEY,
        agg_exprs,
    )
