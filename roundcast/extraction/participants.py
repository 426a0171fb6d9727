"""Extract participant data: player states at events, teammates and duels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundcast.functions.game import is_enemy_kill
from roundcast.operators.temporal import MATCH_TICK_KEYS


def enrich_events(
    events: DataFrame, ticks: DataFrame, roles: Sequence[str], properties: Sequence[str]
) -> DataFrame:
    """Add ``<role>_<property>`` columns from the state of ``<role>_steamid`` at the event's tick.

    The columns are null if no state was recorded at that exact tick. Player states are scanned
    once, regardless of the number of roles.
    """
    columns_by_role = {
        role: [f"{role}_{name}" for name in properties] for role in roles
    }
    conflicts = [
        name
        for names in columns_by_role.values()
        for name in names
        if name in events.columns
    ]
    if conflicts:
        raise ValueError(f"the events already have the columns {conflicts}")

    player_keys = [*MATCH_TICK_KEYS, "steamid"]
    player_ids = F.array(*(f"{role}_steamid" for role in roles))
    participants = events.select(
        *MATCH_TICK_KEYS, F.explode(player_ids).alias("steamid")
    )
    states = (
        ticks.select(*player_keys, *properties)
        .join(participants, player_keys, "left_semi")
        .distinct()
    )
    enriched = events
    for role, names in columns_by_role.items():
        join_keys = [*MATCH_TICK_KEYS, f"{role}_steamid"]
        enriched = enriched.join(states.toDF(*join_keys, *names), join_keys, "left")
    return enriched.select(
        *events.columns, *(name for names in columns_by_role.values() for name in names)
    )


def get_teammates(rosters: DataFrame, gamer_tag: str | None = None) -> DataFrame:
    """Return the team roster for each match and gamer tag, optionally filtered to one tag.

    A duplicated tag is assigned the team from its first row. The player's own row is included.
    """
    name_filter = (
        F.col("name").isNotNull() if gamer_tag is None else F.col("name") == gamer_tag
    )
    player_teams = (
        rosters.filter(name_filter)
        .groupBy("match_id", F.col("name").alias("gamer_tag"))
        .agg(F.min_by("team_number", "seq").alias("team_number"))
    )
    return player_teams.join(rosters, ["match_id", "team_number"]).select(
        "match_id",
        "gamer_tag",
        "seq",
        "team_number",
        F.col("name").alias("teammate_name"),
    )


def filter_duel_events(deaths: DataFrame) -> DataFrame:
    """Filter deaths to kills between two known players on opposing sides, keeping duplicates."""
    is_different_player = F.col("attacker_steamid") != F.col("user_steamid")
    return deaths.filter(is_different_player & is_enemy_kill()).select(
        *MATCH_TICK_KEYS, "attacker_steamid", "user_steamid"
    )


def get_distinct_duels(deaths: DataFrame) -> DataFrame:
    """Return deduplicated duel events."""
    return filter_duel_events(deaths).distinct()


def explode_duels_by_player(duels: DataFrame) -> DataFrame:
    """Explode each duel into one row per player, with ``steamid``, ``opponent`` and ``won``."""
    winner = ("attacker_steamid", "user_steamid", F.lit(True))
    loser = ("user_steamid", "attacker_steamid", F.lit(False))
    player_results = F.stack(F.lit(2), *winner, *loser).alias(
        "steamid", "opponent", "won"
    )
    return duels.select(*MATCH_TICK_KEYS, player_results)
