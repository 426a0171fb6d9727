"""Reconstruct rounds from their start and end events.

Recordings are noisy: rounds restart, and end events can be missing, duplicated or superseded. Two
views handle this. `build_round_spans` keeps every end event, as the feature table does.
`get_played_rounds` deduplicates to one end event per round for reporting.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roundcast.functions.game import SIDES, t_won
from roundcast.operators.temporal import count_events_up_to, join_spans


def get_latest_starts(starts: DataFrame) -> DataFrame:
    """Return the latest ``start_tick`` per round, since a restart supersedes earlier starts."""
    return starts.groupBy("match_id", "round").agg(F.max("tick").alias("start_tick"))


def renumber_round_ends(ends: DataFrame) -> DataFrame:
    """Renumber end events to the round they close, dropping the dummy event at match start."""
    ended_round = (F.col("round") - 1).alias("round")
    return ends.filter(F.col("round") > 1).select(
        "match_id",
        "seq",
        ended_round,
        F.col("tick").alias("end_tick"),
        "winner",
        "reason",
    )


def build_round_spans(
    starts: DataFrame, ends: DataFrame, pair_by: str = "round"
) -> DataFrame:
    """Return one row per end event with its round's ``start_tick`` (null if the start is missing).

    ``pair_by="seq"`` joins the n-th end event to the start of round n, matching exports that rely
    on row order. The two modes agree only if no end event is missing or duplicated.
    """
    if pair_by not in ("round", "seq"):
        raise ValueError(
            f"ends are paired with starts by 'round' or 'seq', not {pair_by!r}"
        )
    start_ticks = get_latest_starts(starts).withColumnRenamed("round", pair_by)
    return (
        renumber_round_ends(ends)
        .join(start_ticks, ["match_id", pair_by], "left")
        .select(
            "match_id", "seq", "round", "start_tick", "end_tick", "winner", "reason"
        )
    )


def union_round_events(starts: DataFrame, ends: DataFrame) -> DataFrame:
    """Union numbered start and end events (batch or streaming) so one aggregation can pair them."""
    start_events = starts.filter(F.col("round") > 0).withColumnRenamed(
        "tick", "start_tick"
    )
    return renumber_round_ends(ends).unionByName(start_events, allowMissingColumns=True)


def pair_round_events(events: DataFrame, **aggregates: Column) -> DataFrame:
    """Pair each round's latest start with its first reported end, dropping incomplete rounds."""
    paired = events.groupBy("match_id", "round").agg(
        F.max("start_tick").alias("start_tick"),
        F.min_by(F.struct("end_tick", "winner", "reason"), "seq").alias("first_end"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    complete_rounds = paired.filter(
        F.col("start_tick").isNotNull() & F.col("first_end").isNotNull()
    )
    return complete_rounds.select(
        "match_id", "round", "start_tick", "first_end.*", *aggregates
    )


def get_played_rounds(starts: DataFrame, ends: DataFrame) -> DataFrame:
    """Return one row per match and round, with its start and end ticks, winner and reason."""
    return pair_round_events(union_round_events(starts, ends))


def is_decided() -> Column:
    """Return whether the round was won by T or CT."""
    return F.col("winner").isin(*SIDES)


def join_events_to_rounds(
    events: DataFrame, rounds: DataFrame, prefer: str = "round"
) -> DataFrame:
    """Range join events to the round that contains them, dropping events outside any round."""
    return join_spans(events, rounds, prefer)


def compute_match_bounds(starts: DataFrame, ends: DataFrame) -> DataFrame:
    """Compute each match's live tick range: latest round 1 start (after warm-up) to last end."""
    first_round_start = F.when(F.col("round") == 1, F.col("start_tick"))
    return (
        union_round_events(starts, ends)
        .groupBy("match_id")
        .agg(
            F.max(first_round_start).alias("first_round_tick"),
            F.max("end_tick").alias("last_end_tick"),
        )
    )


def build_round_intervals(starts: DataFrame, ends: DataFrame) -> DataFrame:
    """Join the output of `build_round_spans` to each match's live tick range."""
    return build_round_spans(starts, ends).join(
        compute_match_bounds(starts, ends), "match_id"
    )


def assign_death_rounds(
    deaths: DataFrame, starts: DataFrame, ends: DataFrame
) -> DataFrame:
    """Assign each death its round, outcome and ``status`` ("kill" or the exclusion reason)."""
    tick = F.col("tick")
    first_tick = F.col("first_round_tick")
    last_tick = F.col("last_end_tick")
    status = (
        F.when(F.col("attacker_name").isNull(), "no_attacker")
        .when(first_tick.isNull() | (tick <= first_tick), "before_live")
        .when(last_tick.isNull() | (tick > last_tick), "after_live")
        .when(F.col("round").isNull(), "between_rounds")
        .otherwise("kill")
    )
    passthrough_columns = ["match_id", "tick", "attacker_name", "user_name"]
    deaths_with_round = join_spans(
        deaths.select(*passthrough_columns),
        build_round_spans(starts, ends),
        "seq",
        "left",
    )
    return deaths_with_round.join(
        compute_match_bounds(starts, ends), "match_id", "left"
    ).select(
        *passthrough_columns,
        "round",
        "winner",
        "reason",
        t_won().alias("t_won_round"),
        status.alias("status"),
    )


def audit_round_pairing(
    starts: DataFrame, ends: DataFrame, deaths: DataFrame
) -> DataFrame:
    """Compare each end event's start tick and death count under both pairing modes."""
    starts_by_position = get_latest_starts(starts).toDF(
        "match_id", "seq", "start_by_position"
    )
    spans = (
        build_round_spans(starts, ends)
        .withColumnRenamed("start_tick", "start_by_round")
        .join(starts_by_position, ["match_id", "seq"], "left")
    )
    boundaries = starts.select("match_id", "tick").union(
        ends.select("match_id", "tick")
    )
    cumulative_deaths = count_events_up_to(deaths, boundaries)
    for boundary in ("end_tick", "start_by_round", "start_by_position"):
        counts = cumulative_deaths.toDF("match_id", boundary, f"deaths_at_{boundary}")
        spans = spans.join(counts, ["match_id", boundary], "left")

    def count_deaths_since(start_col: str) -> Column:
        return F.greatest(
            F.col("deaths_at_end_tick") - F.col(f"deaths_at_{start_col}"), F.lit(0)
        )

    return spans.select(
        "match_id",
        "seq",
        "round",
        "end_tick",
        "start_by_round",
        "start_by_position",
        F.col("start_by_round").eqNullSafe(F.col("start_by_position")).alias("agrees"),
        count_deaths_since("start_by_round").alias("deaths_by_round"),
        count_deaths_since("start_by_position").alias("deaths_by_position"),
    )
