"""Graph analyses of the relationships between player ids, clubs and competitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoutlake.checkpoints import materialize
from scoutlake.domain.record import get_source_fields
from scoutlake.operators.flatten import flatten_fields
from scoutlake.operators.graph import group_by_shared_values, page_rank
from scoutlake.operators.joins import broadcast_if_small, join_on, with_group_aggregates
from scoutlake.operators.summaries import count_rows, grouped_summary
from scoutlake.plans.careers import (
    MAIN_TEAM,
    PLAYER_SEASON_KEY,
    club_minutes,
    last_season,
)
from scoutlake.plans.inputs import read_silver
from scoutlake.sources.dataset import Source, read_records


def player_identity_clusters(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Cluster player ids that refer to the same person, which key-based deduplication cannot detect.

    Ids match on photo, or on name, nationality and height together. Matches are transitive.
    """
    fields = get_source_fields(
        ["player_id", "first_name", "last_name", "nationality", "height_cm"]
    )
    records_df = read_records(
        spark, data_dir, ["player.photo", *(field.path for field in fields)]
    )
    players_df = flatten_fields(
        records_df.select("player").distinct(), fields, ["player.photo"]
    )
    match_key_exprs = [
        "lower(first_name)",
        "lower(last_name)",
        "nationality",
        "string(height_cm)",
    ]
    match_keys_df = players_df.filter("player_id IS NOT NULL").selectExpr(
        "player_id",
        f"explode(array(array(photo), array({', '.join(match_key_exprs)}))) AS clue",
    )
    cleaned_keys_df = match_keys_df.selectExpr(
        "player_id", "IF(forall(clue, part -> part <> ''), to_json(clue), NULL) AS clue"
    )
    clusters_df = materialize(
        group_by_shared_values(materialize(cleaned_keys_df), "player_id", via="clue")
    )
    clusters_with_size_df = with_group_aggregates(
        clusters_df, ["component"], {"cluster_size": "count(*)"}
    )
    return clusters_with_size_df.withColumnRenamed("component", "cluster_id")


def club_transfer_components(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Group clubs into transfer markets, the connected components of clubs linked by shared players."""
    silver_df = read_silver(spark, data_dir, []).filter("team_id IS NOT NULL")
    player_clubs_df = materialize(silver_df.select("player_id", "team_id"))
    components_df = group_by_shared_values(player_clubs_df, "team_id", via="player_id")
    # A player's clubs are all in the same component, so assign each player to one club to avoid double counting.
    assigned_clubs_df = grouped_summary(
        player_clubs_df, ["player_id"], {"team_id": "min(team_id)"}
    )
    clubs_df = materialize(
        components_df.join(
            count_rows(assigned_clubs_df, ["team_id"], "players"), "team_id", "left"
        )
    )
    club_markets_df = with_group_aggregates(
        clubs_df,
        ["component"],
        {"market_teams": "count(*)", "market_players": "sum(players)"},
    )
    return club_markets_df.selectExpr(
        "team_id", "component AS market_id", "market_teams", "market_players"
    )


def club_transfer_rank(
    spark: SparkSession, data_dir: Source, iterations: int = 20
) -> DataFrame:
    """Score clubs as transfer destinations using PageRank over players' season-to-season changes of main club."""
    minutes_df = materialize(club_minutes(read_silver(spark, data_dir, [])))
    main_clubs_df = grouped_summary(minutes_df, PLAYER_SEASON_KEY, {"dst": MAIN_TEAM})
    transfers_df = main_clubs_df.selectExpr(
        f"{last_season('dst')} AS src", "dst"
    ).filter("src <> dst")
    edges_df = materialize(count_rows(transfers_df, ["src", "dst"], "weight"))

    endpoints_df = edges_df.selectExpr(
        "stack(2, dst, weight, 0L, src, 0L, weight) AS (node, arrivals, departures)"
    )
    degree_aggs = {"arrivals": "sum(arrivals)", "departures": "sum(departures)"}
    nodes_df = materialize(
        grouped_summary(
            endpoints_df.union(minutes_df.selectExpr("team_id", "0L", "0L")),
            ["node"],
            degree_aggs,
        )
    )
    return nodes_df.join(
        page_rank(nodes_df, edges_df, iterations), "node"
    ).withColumnRenamed("node", "team_id")


def league_adjusted_ratings(
    spark: SparkSession,
    data_dir: Source,
    iterations: int = 10,
    prior_minutes: int = 900,
) -> DataFrame:
    """Make ratings comparable across competitions, using players who appear in more than one.

    Models a rating as player ability plus a league offset, fitted by alternating least squares weighted by
    minutes. ``prior_minutes`` regularizes the offsets toward 0 to stabilize small competitions.
    """
    rated_df = read_silver(spark, data_dir, ["rating"]).filter("rating IS NOT NULL")
    player_league_aggs = {
        "lines": "count(*)",
        "minutes": "sum(minutes_played)",
        "points": "sum(rating * minutes_played)",
    }
    player_leagues_df = materialize(
        grouped_summary(rated_df, ["league_id", "player_id"], player_league_aggs)
    )
    league_count = player_leagues_df.select("league_id").distinct().count()
    league_aggs = {
        "rated_rows": "sum(lines)",
        "mean_rating": "sum(points) / sum(minutes)",
        "offset": f"sum(points - minutes * ability) / ({prior_minutes} + sum(minutes))",
    }
    # One row per player and competition. All iterations reuse this shuffle as long as the offsets can be broadcast.
    partitioned_df = player_leagues_df.repartition("player_id")
    player_window = "OVER (PARTITION BY player_id)"
    ability_sql = f"sum(points - minutes * coalesce(offset, 0)) {player_window} / sum(minutes) {player_window} AS ability"
    leagues_df = player_leagues_df.selectExpr("league_id", "0D AS offset").limit(0)
    for _ in range(iterations):
        offsets_df = broadcast_if_small(
            leagues_df.select("league_id", "offset"), league_count
        )
        abilities_df = join_on(
            partitioned_df, offsets_df, ["league_id"], "left"
        ).selectExpr("*", ability_sql)
        leagues_df = grouped_summary(abilities_df, ["league_id"], league_aggs)
    return leagues_df.selectExpr(
        "league_id",
        "rated_rows",
        "mean_rating",
        "mean_rating - offset AS adjusted_rating",
    )
