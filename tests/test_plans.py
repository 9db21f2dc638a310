"""Tests for the physical plan properties that jobs rely on to scale."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest

from scoutlake.checkpoints import get_checkpoint_dir
from scoutlake.domain import gold, silver
from scoutlake.operators.joins import with_group_aggregates
from scoutlake.plans import audits, cleaning, rankings
from scoutlake.plans.inputs import ALL_LEAGUES, read_bronze, read_silver
from scoutlake.session import session_settings
from scoutlake.sources.dataset import read_table
from scoutlake.sources.responses import classify_responses


@pytest.fixture
def plan_of(capsys, spark):
    def explain(df):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_league_filter_and_partial_deduplication_run_before_shuffle(
    spark, awkward_dir, plan_of
):
    plan = plan_of(audits.quality_report(spark, awkward_dir))
    before_shuffle = plan[plan.rindex("Exchange") :]
    assert re.search(r"WindowGroupLimit .* Partial", before_shuffle)
    assert re.search(r"Filter .*league\.id = 135", before_shuffle)
    assert "Python" not in plan


def test_content_tiebreaker_applies_only_within_the_same_run(
    spark, awkward_dir, plan_of
):
    latest_df = silver.candidates(
        read_bronze(spark, awkward_dir), order_by=silver.CONTENT_ORDER_COLUMNS
    )
    after_shuffle, before_shuffle = plan_of(silver.filter_league(latest_df, 135)).split(
        "Exchange"
    )
    assert re.search(
        r"WindowGroupLimit .*\[run_ts#\d+ DESC NULLS LAST], rank.* Partial",
        before_shuffle,
    )
    assert re.search(r"Filter .*league\.id = 135", before_shuffle)
    assert "player_name" not in before_shuffle and re.search(
        r"player_name#\d+ DESC", after_shuffle
    )


def test_only_requested_leagues_are_deduplicated(spark, awkward_dir, plan_of):
    silver_df = read_silver(spark, awkward_dir, ["nationality"])
    plan = plan_of(
        rankings.join_target_cohorts(
            silver_df, rankings.read_targets(spark, awkward_dir)
        )
    )
    assert re.search(
        r"array_contains\(Subquery .*league\.id", plan.partition("Partial")[2]
    )


def test_backfill_deduplicates_only_the_requested_season(spark, awkward_dir, plan_of):
    plan = plan_of(
        read_silver(spark, awkward_dir, []).filter(ALL_LEAGUES.in_partitions([(2023,)]))
    )
    assert "= 2023" in plan.partition("Partial")[2]


def test_unused_nested_fields_are_pruned(spark, awkward_dir, plan_of):
    read_schema = plan_of(audits.quality_report(spark, awkward_dir)).partition(
        "ReadSchema"
    )[2]
    assert "player:struct<id:bigint>" in read_schema and "duels" in read_schema
    assert "tackles" not in read_schema and "name" not in read_schema


def test_gold_filters_are_pushed_down_to_silver_scan(spark, awkward_dir, plan_of):
    plan = plan_of(
        gold.position_performance_breakdown(
            cleaning.players_cleaned(spark, awkward_dir)
        )
    )
    assert (
        "EqualTo(nationality,colombia)" in plan
        and "GreaterThanOrEqual(minutes_played,900)" in plan
    )


def test_page_class_filter_does_not_reparse_json(spark, awkward_dir, plan_of):
    responses_df = classify_responses(read_table(spark, awkward_dir, "player_pages"))
    assert (
        "from_json"
        not in plan_of(responses_df.filter("page_class = 'data'")).partition(
            "FileScan"
        )[2]
    )


def test_group_aggregates_use_skew_join_when_too_large_to_broadcast(spark, plan_of):
    df = spark.range(60_000).selectExpr(
        "IF(id % 2 = 0, 0, id) AS cohort", "xxhash64(id) AS score"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    with session_settings(spark, skew_join_conf):
        count_df = with_group_aggregates(
            df, ["cohort"], {"best": "max(score)"}
        ).selectExpr("count_if(score = best)")
        assert count_df.collect() == [(30_001,)]
        assert "skew=true" in plan_of(count_df)


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
