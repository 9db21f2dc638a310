"""Test the silver and gold tables against hand-calculated results for a small sample league."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, concat, lit, raise_error, udf

from scoutlake.domain import gold, silver
from scoutlake.domain.target import Target
from scoutlake.operators.quality import Expectations, QualityError, Rule, expect_drop
from scoutlake.plans import audits, cleaning, publishing, refresh
from scoutlake.plans.inputs import read_bronze
from scoutlake.session import create_local_df
from scoutlake.sources.lakehouse import Lakehouse
from tests.builders import bronze_row, day, entry, record, write_tables
from tests.compare import assert_same_rows

_COLUMNS = (
    "appearances minutes_played rating goals_total assists_total shots_total shots_on_target pass_accuracy_percent "
    "dribble_attempts dribbles_successful duels_total duels_won saves yellow_cards red_cards"
).split()
_TEAM_IDS = {"Alpha": 1, "Beta": 2, "Gamma": 3}
_ = None


def line(team, position, *values, league_id=135):
    stats = dict(zip(_COLUMNS, values, strict=False))
    return entry(
        team_id=_TEAM_IDS[team],
        team_name=team,
        league_id=league_id,
        position=position,
        **stats,
    )


def make_sample_league():
    defender = line(
        "Beta", "Defender", 30, 2700, "7.25", 0, 1, 0, 0, _, _, _, 200, 150, _, 5, 0
    )
    latest_records = [
        record(
            1,
            line(
                "Alpha",
                "Attacker",
                20,
                1800,
                "7.0",
                10,
                2,
                40,
                20,
                70,
                20,
                10,
                100,
                40,
                _,
                2,
                0,
            ),
            line("Alpha", "Attacker", 2, 180, "9.0", 5, _, 6, 5, league_id=137),
        ),
        record(
            2,
            line(
                "Alpha",
                "Midfielder",
                10,
                900,
                "6.5",
                2,
                4,
                8,
                2,
                80,
                8,
                6,
                50,
                25,
                _,
                3,
                1,
            ),
            nationality="COLOMBIA",
        ),
        record(3, defender),
        record(4, defender),
        record(
            5,
            line(
                "Beta",
                "Goalkeeper",
                32,
                2880,
                "6.75",
                _,
                _,
                _,
                _,
                60,
                _,
                _,
                10,
                10,
                80,
                1,
                0,
            ),
        ),
        record(
            6,
            line("Alpha", "Attacker", 12, 899, "8.0", 12, 0, 16, 12),
            line("Gamma", "Attacker", 3, 100),
        ),
        record(7, line("Gamma", "Coach", 12, 1000, "6.0", 1, 0, 4, 1, 50)),
        record(
            8,
            line("Alpha", "Attacker", 34, 3000, "7.5", 30, 9, _, 2, 101, 1, 2, 1, 2),
            nationality="D'Ambre",
        ),
        record(9, line("Beta", "Defender", 2, _)),
        record(10, line("Beta", "Defender", 0, 0)),
        record(None, line("Beta", "Defender", 1, 90, league_id=137)),
    ]
    rows = [bronze_row(payload, day(1)) for payload in latest_records]
    late_arriving_row = bronze_row(record(1, line("Alpha", "Attacker", 0, 0)), day(0))
    return [*rows, late_arriving_row]


@pytest.fixture(scope="module")
def league_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("league"), raw_players=make_sample_league()
    )


@pytest.fixture(scope="module")
def refreshed(spark, league_dir):
    lake = Lakehouse.scratch(spark)
    refresh.refresh_silver_gold(spark, league_dir, lake=lake)
    return lake


def test_rule_counts_are_stored(refreshed):
    counts = {
        row.rule: (row.passed, row.failed)
        for row in refreshed.read(cleaning.SILVER_QUALITY).collect()
    }
    assert counts.pop("valid_player_id") == (11, 0)
    assert counts.pop("active_players_only") == (9, 2)
    assert list(counts.values()) == [(10, 1)] * 5
    assert refreshed.read(publishing.PERFORMANCE_QUALITY).collect() == [
        ("valid_nationality_filter", "warn", 8, 0)
    ]


def test_player_performance_lists_top_scorers_first(refreshed):
    rows = (
        publishing.read_gold(refreshed, publishing.PERFORMANCE)
        .select("goals_total", "assists_total")
        .collect()
    )
    assert rows == [(12, 0), (10, 2), (2, 4), (1, 0), (0, 1), (0, 1), (0, 0), (0, 0)]


def test_player_ranking(refreshed):
    columns = [
        "performance_rank",
        "player_name",
        "composite_score",
        "normalized_goals",
        "normalized_assists",
    ]
    rows = (
        publishing.read_gold(refreshed, publishing.RANKING)
        .select(*columns, "goal_contributions")
        .collect()
    )
    assert [row.performance_rank for row in rows] == [1, 2, 3, 4, 4, 6]
    assert sorted(rows) == [
        (1, "P1", 59.4, 100, 50, 12),
        (2, "P5", 56.7, 0, 0, 0),
        (3, "P2", 55.3, 20, 100, 6),
        (4, "P3", 33.06, 0, 25, 1),
        (4, "P4", 33.06, 0, 25, 1),
        (6, "P7", 0, 10, 0, 1),
    ]


def test_team_contribution(refreshed):
    assert publishing.read_gold(refreshed, publishing.CONTRIBUTION).collect() == [
        ("alpha", 2024, 3, 24, 6, 3599, 7.17, 75),
        ("gamma", 2024, 2, 1, 0, 1100, 6, 50),
        ("beta", 2024, 3, 0, 2, 8280, 7.08, 60),
    ]


def test_position_breakdown(refreshed):
    assert publishing.read_gold(refreshed, publishing.BREAKDOWN).collect() == [
        ("attacker", 2024, 1, 10, 2, 1800, 7, 40, 50),
        ("coach", 2024, 1, 1, 0, 1000, 6, None, 25),
        ("defender", 2024, 2, 0, 2, 2700, 7.25, 75, None),
        ("goalkeeper", 2024, 1, 0, 0, 2880, 6.75, 100, None),
        ("midfielder", 2024, 1, 2, 4, 900, 6.5, 50, 25),
    ]


def test_league_summary(refreshed):
    assert publishing.read_gold(refreshed, publishing.SUMMARY).collect() == [
        (8, 25, 8, 12979, 6.96, 65, 68, 16, 1)
    ]
    result_df = gold.league_nationality_summary(
        refreshed.read(cleaning.PLAYERS_CLEANED), Target(nationality="nowhere")
    )
    assert result_df.collect() == [(0, *[None] * 8)]


def test_tables_are_registered_in_catalog_with_comments(spark, refreshed):
    for table in [
        cleaning.PLAYERS_CLEANED,
        *(gold_table.table() for gold_table in publishing.GOLD_TABLES),
    ]:
        assert (
            spark.catalog.getTable(refreshed.identifier(table)).description
            == table.comment
        )


def test_unregistered_table_is_resolved_by_path(spark, refreshed):
    other_lake = Lakehouse(spark, refreshed.root, prefix=f"{refreshed.prefix}_again")
    assert other_lake.read(cleaning.PLAYERS_CLEANED).count() == 9


def test_prefix_cannot_be_reused_for_different_root(spark, refreshed, tmp_path):
    other_lake = Lakehouse(
        spark, str(tmp_path / "my lake"), prefix=f"{refreshed.prefix}_spaced"
    )
    other_lake.create_namespaces()
    assert Lakehouse(spark, other_lake.root, other_lake.prefix).root == other_lake.root
    with pytest.raises(ValueError, match="already belongs"):
        Lakehouse(spark, other_lake.root, refreshed.prefix)


def test_rerun_overwrites_tables(spark, league_dir, refreshed):
    totals = refresh.refresh_silver_gold(spark, league_dir, lake=refreshed).collect()
    assert sorted(row.row_count for row in totals) == [1, 3, 5, 6, 8, 9]


def test_nationality_min_minutes_and_weights_are_configurable(refreshed):
    silver_df = refreshed.read(cleaning.PLAYERS_CLEANED)
    assert gold.player_performance(silver_df, Target(nationality=" D'AMBRE")).select(
        "player_id"
    ).collect() == [(8,)]
    ranking_df = gold.player_ranking(
        silver_df, Target(min_minutes=899, weights={"attacker": {"goals": 1.0}})
    )
    assert sorted(ranking_df.select("performance_rank", "player_name").collect())[
        :2
    ] == [(1, "P6"), (2, "P1")]
    with pytest.raises(ValueError, match="gaols"):
        Target(weights={"attacker": {"gaols": 1.0}})


def test_failed_steps_preserve_existing_tables(
    spark, data_folder, league_dir, refreshed
):
    tables = [
        cleaning.PLAYERS_CLEANED,
        *(gold_table.table() for gold_table in publishing.GOLD_TABLES),
    ]
    files_before = [refreshed.read(table).inputFiles() for table in tables]

    null_id_dir = data_folder(
        raw_players=[
            *make_sample_league(),
            bronze_row(record(None, entry(minutes_played=0))),
        ]
    )
    outcome = refresh.refresh_tables(refreshed, read_bronze(spark, null_id_dir))
    assert outcome.statuses == {"silver": "failed", "gold": "skipped"}
    with pytest.raises(QualityError, match="valid_player_id"):
        outcome.raise_if_failed()
    assert [refreshed.read(table).inputFiles() for table in tables] == files_before

    outcome = refresh.refresh_tables(
        refreshed, read_bronze(spark, league_dir), Target(nationality="nowhere")
    )
    assert outcome.statuses == {"silver": "succeeded", "gold": "failed"}
    assert "'nowhere' has 900 minutes" in str(outcome.error)
    assert [refreshed.read(table).inputFiles() for table in tables[1:]] == files_before[
        1:
    ]


def test_task_failure_during_write_preserves_all_tables(spark, league_dir, refreshed):
    def snapshot_tables():
        tables = [
            cleaning.PLAYERS_CLEANED,
            *(gold_table.table() for gold_table in publishing.GOLD_TABLES),
        ]
        return [
            (df.inputFiles(), sorted(map(repr, df.collect())))
            for df in map(refreshed.read, tables)
        ]

    before = snapshot_tables()
    error_expr = raise_error(concat(lit("lost "), col("player.name"))).cast("string")
    failing_df = read_bronze(spark, league_dir).withColumn(
        "player", col("player").withField("name", error_expr)
    )
    outcome = refresh.refresh_tables(refreshed, failing_df)
    assert outcome.statuses == {
        "silver": "failed",
        "gold": "skipped",
    } and "lost" in str(outcome.error)
    assert snapshot_tables() == before

    failing_silver_df = refreshed.read(cleaning.PLAYERS_CLEANED).withColumn(
        "blocks", raise_error("lost").cast("int")
    )
    with pytest.raises(Exception, match="lost"):
        publishing.build_gold(refreshed, failing_silver_df, Target())
    assert snapshot_tables() == before


def test_silver_is_read_once_for_all_gold_tables(spark, league_dir, lake):
    silver_df = cleaning.players_cleaned(spark, league_dir, lake=lake)
    rows_read = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def count_row():
        rows_read.add(1)
        return True

    publishing.build_gold(
        lake, silver_df.filter(count_row.asNondeterministic()()), Target()
    )
    assert rows_read.value == silver_df.count()


def test_gold_tables_written_together_match_standalone_builds(spark, data_folder, lake):
    records = [
        *[
            record(
                1,
                entry(
                    position="Attacker", rating="7.1", goals_total=3, team_name="Alpha"
                ),
            )
        ]
        * 2,
        record(
            1,
            entry(team_id=None, season=None),
            entry(team_id=2, minutes_played=5),
            None,
        ),
        record(2, entry(goals_total=1), name=None),
        record(3, entry(goals_total=9), nationality=None),
        record(4, entry(goals_total=8), nationality="Varenia"),
        record(5),
    ]
    refresh.refresh_silver_gold(
        spark,
        data_folder(raw_players=[bronze_row(payload) for payload in records]),
        lake=lake,
    )
    assert publishing.read_gold(lake, publishing.PERFORMANCE).count() == 4
    assert lake.read(publishing.PERFORMANCE_QUALITY).collect() == [
        ("valid_nationality_filter", "warn", 4, 0)
    ]
    for table in publishing.GOLD_TABLES:
        written_df = lake.read(table.table())
        expected_df = table.build(lake.read(cleaning.PLAYERS_CLEANED), Target())
        assert written_df.dtypes == expected_df.dtypes
        assert_same_rows(written_df.collect(), expected_df.collect())


def test_rule_counts_are_stored_for_successful_and_failed_builds(
    spark, data_folder, lake
):
    valid = bronze_row(record(1, entry()))
    cleaning.players_cleaned(spark, data_folder(raw_players=[valid]), lake=lake)
    with pytest.raises(QualityError):
        cleaning.players_cleaned(
            spark,
            data_folder(raw_players=[valid, bronze_row(record(None, entry()))]),
            lake=lake,
        )
    fail_rules_df = (
        lake.read(cleaning.SILVER_QUALITY)
        .filter("action = 'fail'")
        .orderBy("checked_at")
    )
    assert fail_rules_df.select(
        "league_id", "published", "passed", "failed"
    ).collect() == [(135, True, 1, 0), (135, False, 1, 1)]


def test_rows_with_missing_ids_are_quarantined_with_reason(spark, data_folder, lake):
    records = [
        record(1, entry(), entry(league_id=None)),
        record(None, entry(minutes_played=0), entry(league_id=None)),
    ]
    data_dir = data_folder(raw_players=[bronze_row(payload) for payload in records])
    assert cleaning.players_cleaned_all_leagues(spark, data_dir, lake).count() == 1
    reasons = sorted(
        row.reason for row in lake.read(cleaning.UNIDENTIFIED_STAT_LINES).collect()
    )
    assert reasons == ["no league id", "no league id, no player id", "no player id"]


def test_custom_rules_treat_null_results_as_violations(spark, league_dir):
    rules = [Rule("accurate", "shot_accuracy_percent >= 50")]
    assert audits.quality_report(spark, league_dir, rules=rules).collect() == [
        ("accurate", "warn", 2, 9)
    ]
    checks = Expectations(
        create_local_df(spark, [(1,), (0,), (None,)], "x int"),
        [expect_drop("positive", "x > 0")],
    )
    assert checks.rows.collect() == [(1,)]
    assert checks.report().collect() == [("positive", "drop", 1, 2)]


def test_fields_missing_from_schema_become_typed_nulls(spark):
    bronze_df = spark.sql(
        "SELECT named_struct('id', 1L) AS player, array(named_struct('unknown', 1)) AS statistics"
    )
    flattened_df = silver.flatten_statistics(
        bronze_df, ["player_id", "height_cm", "rating"], keep=[]
    )
    assert flattened_df.dtypes == [
        ("player_id", "bigint"),
        ("height_cm", "int"),
        ("rating", "double"),
    ]
    assert_same_rows(flattened_df.collect(), [(1, None, None)])


def test_unparseable_values_are_reported(spark, data_folder):
    payload = record(
        1,
        entry(rating="6,85", saves=2**32),
        entry(rating="7.1"),
        height="n/a",
        weight="80 kg",
    )
    result_df = audits.unreadable_values(
        spark, data_folder(raw_players=[bronze_row(payload)])
    )
    assert sorted(result_df.collect()) == [
        ("height_cm", "n/a", 2),
        ("rating", "6,85", 1),
        ("saves", "4294967296", 1),
    ]
