"""Streaming jobs that incrementally update tables from match telemetry.

Recordings are uploaded hours or weeks after a match and ticks are not wall-clock time, so no
watermark is used. Late rows are never dropped, and results are independent of order and batching.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundcast.analytics.combat import merge_fights, deaths_to_fights
from roundcast.extraction.kills import DEFAULT_OPTIONS, FeatureOptions, kill_features
from roundcast.extraction.participants import (
    explode_duels_by_player,
    filter_duel_events,
)
from roundcast.extraction.rounds import pair_round_events, union_round_events
from roundcast.extraction.state import living_players
from roundcast.functions import game
from roundcast.operators.temporal import MATCH_TICK_KEYS
from roundcast.sources.revisions import RevisionTable
from roundcast.sources.schemas import MATCH_FEATURES, to_ddl
from roundcast.sources.scratch import checkpoint
from roundcast.sources.tables import Telemetry, build_match_filter
from roundcast.streaming.sink import LiveTable, start_revision_stream, upsert


def follow_features(
    headers: DataFrame,
    open_telemetry: Callable[[], Telemetry],
    path: str,
    interval: str | None = None,
    options: FeatureOptions = DEFAULT_OPTIONS,
) -> LiveTable:
    """Append each match's kill features when its header arrives, marking its telemetry complete.

    The other tables are reopened for each micro-batch, because a DataFrame does not pick up files
    added after it was created.
    """

    def extract_features(batch_df: DataFrame) -> DataFrame:
        return kill_features(open_telemetry().of_matches(batch_df), options)

    table = RevisionTable(headers.sparkSession, path, schema=to_ddl(MATCH_FEATURES))
    return start_revision_stream(
        headers.filter(game.is_recording()), table, interval, extract_features
    )


def follow_alive_counts(
    ticks: DataFrame, path: str, interval: str | None = None
) -> LiveTable:
    """Maintain per-tick counts of all players and each team's living players, excluding warm-up.

    The query is stateless. The table stores the player IDs for each count in ``_<count>``, and each
    micro-batch is merged with the stored rows for the same ticks, regardless of their age.
    """
    id_sets = {
        "_players": F.collect_set("steamid"),
        "_t_alive": living_players(game.T_TEAM),
        "_ct_alive": living_players(game.CT_TEAM),
    }
    counts = {name[1:]: F.size(name).cast("bigint") for name in id_sets}
    column_types = dict.fromkeys([*MATCH_TICK_KEYS, *counts], "bigint") | dict.fromkeys(
        id_sets, "array<bigint>"
    )
    table = RevisionTable(
        ticks.sparkSession, path, MATCH_TICK_KEYS, to_ddl(column_types)
    )

    def merge_batch(batch_df: DataFrame) -> DataFrame:
        agg_exprs = (expr.alias(name) for name, expr in id_sets.items())
        # Do not checkpoint: that would lose the partitioning by tick, which the join can reuse.
        incoming_df = batch_df.groupBy(*MATCH_TICK_KEYS).agg(*agg_exprs)
        match_ids_df = checkpoint(batch_df.select("match_id").distinct())
        stored_df = build_match_filter(match_ids_df, exact=False)(table.read())
        stored_ids_df = stored_df.select(
            *MATCH_TICK_KEYS, F.struct(*id_sets).alias("earlier")
        )
        merged_id_sets = {
            name: F.coalesce(F.array_union(name, f"earlier.{name}"), name)
            for name in id_sets
        }
        joined_df = incoming_df.join(stored_ids_df, MATCH_TICK_KEYS, "left")
        return (
            joined_df.withColumns(merged_id_sets)
            .withColumns(counts)
            .select(*column_types)
        )

    # Project early: each batch is read twice, and Spark cannot prune columns inside foreachBatch.
    player_states_df = ticks.filter(game.is_live()).select(
        *MATCH_TICK_KEYS, "steamid", "is_alive", "team_num"
    )
    return start_revision_stream(player_states_df, table, interval, merge_batch)


def follow_rounds(
    starts: DataFrame, ends: DataFrame, path: str, interval: str | None = None
) -> LiveTable:
    """Pair round starts and ends, updating a round when a restart or an earlier end arrives.

    A stream-stream join cannot retract an emitted pair, so the streams are unioned and aggregated.
    """
    rounds_df = pair_round_events(
        union_round_events(starts, ends).distinct(), restarts=F.count("start_tick") - 1
    )
    return upsert(rounds_df, path, ["match_id", "round"], interval)


def follow_player_totals(
    deaths: DataFrame, path: str, interval: str | None = None
) -> LiveTable:
    """Maintain a leaderboard of duels won, duels lost and matches played for each player.

    Each duel is exploded into two rows per player: one for the duel and one, with a null duel, for
    match participation. After deduplication, all totals are simple counts.
    """
    duel = F.struct("tick", "opponent", "won")
    player_events_df = explode_duels_by_player(filter_duel_events(deaths)).select(
        "steamid", "match_id", F.explode(F.array(duel, F.lit(None))).alias("duel")
    )
    totals_df = (
        player_events_df.distinct()
        .groupBy("steamid")
        .agg(
            F.count_if("duel.won").alias("kills"),
            F.count_if(~F.col("duel.won")).alias("deaths"),
            F.count_if(F.col("duel").isNull()).alias("n_matches"),
        )
    )
    return upsert(totals_df, path, ["steamid"], interval)


def follow_fights(
    deaths: DataFrame, path: str, interval: str | None = None
) -> LiveTable:
    """Sessionize deaths into fights, with at most five seconds between consecutive deaths.

    A late death can extend a fight or merge two. Each micro-batch is merged with the stored fights
    for its matches, and the result overwrites those matches' rows, removing superseded fights.
    """
    new_fights_df = deaths_to_fights(deaths)
    table = RevisionTable(deaths.sparkSession, path, ["match_id"], new_fights_df.schema)

    def merge_batch(batch_df: DataFrame) -> DataFrame:
        incoming_df = checkpoint(batch_df)
        stored_df = build_match_filter(incoming_df.select("match_id").distinct())(
            table.read()
        )
        return merge_fights(stored_df.unionByName(incoming_df))

    return start_revision_stream(new_fights_df, table, interval, merge_batch)
