"""Detect squads of players who regularly queue together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundcast.functions.game import TEAMS
from roundcast.operators.components import connected_components
from roundcast.operators.lookup import join_lookup, measure_table_bytes
from roundcast.sources.scratch import checkpoint


def find_frequent_teammates(rosters: DataFrame, min_matches: int = 2) -> DataFrame:
    """Find pairs (``steamid`` < ``partner``) who shared a team in at least ``min_matches`` matches.

    The self-join is keyed on match and team, so a player who is in every match adds a few rows
    per match without creating a hot key. Players with too few matches are filtered out first.
    """
    player_teams = (
        rosters.filter(F.col("steamid").isNotNull())
        .groupBy("match_id", "steamid")
        .agg(F.min_by("team_number", "seq").alias("team"))
        .filter(F.col("team").isin(*TEAMS))
    )
    match_counts = checkpoint(player_teams.groupBy("steamid").count())
    candidates = (
        join_lookup(
            player_teams, match_counts, ["steamid"], measure_table_bytes(match_counts)
        )
        .filter(F.col("count") >= min_matches)
        .drop("count")
    )
    return (
        candidates.join(
            candidates.withColumnRenamed("steamid", "partner"), ["match_id", "team"]
        )
        .filter(F.col("steamid") < F.col("partner"))
        .groupBy("steamid", "partner")
        .agg(F.count("*").alias("matches"))
        .filter(F.col("matches") >= min_matches)
    )


def assign_squads(rosters: DataFrame, min_matches: int = 2) -> DataFrame:
    """Assign each player with frequent teammates to a squad using connected components."""
    edges = checkpoint(find_frequent_teammates(rosters, min_matches))
    partner_counts = (
        edges.select(F.explode(F.array("steamid", "partner")).alias("steamid"))
        .groupBy("steamid")
        .agg(F.count("*").alias("partners"))
    )
    squads = connected_components(edges, "steamid", "partner").toDF(
        "steamid", "squad_id"
    )
    sizes = checkpoint(squads.groupBy("squad_id").agg(F.count("*").alias("squad_size")))
    return join_lookup(
        partner_counts.join(squads, "steamid"),
        sizes,
        ["squad_id"],
        measure_table_bytes(sizes),
    )
