"""Validate each match against the extraction requirements so invalid recordings can be excluded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roundcast.functions.game import elapsed_seconds, is_live, is_recording
from roundcast.operators.stacking import stack
from roundcast.operators.temporal import MATCH_TICK_KEYS
from roundcast.sources.tables import Telemetry

# Required checks for each match, mapped to the rejection reason reported on failure.
REQUIREMENTS = {
    "has_header": "no_header",
    "is_demo": "not_a_recording",
    "has_ticks": "no_player_states",
    "has_first_round": "no_first_round",
    "has_round_end": "no_round_end",
}
# Error counts must be zero; warning counts are only reported.
ERROR_CHECKS = ("unnumbered_ends", "plants_without_clock")
WARNING_CHECKS = ("deaths_without_state",)


def _select_indicators(
    df: DataFrame, keys: list[str], **indicators: Column
) -> DataFrame:
    return df.select(
        *keys, *(indicator.alias(name) for name, indicator in indicators.items())
    )


def _compute_tick_indicators(telemetry: Telemetry) -> DataFrame:
    """Check events against player states per tick, using one aggregation instead of two joins."""
    has_clock = is_live() & elapsed_seconds().isNotNull()
    indicator_dfs = [
        _select_indicators(
            telemetry.ticks, MATCH_TICK_KEYS, is_state=F.lit(True), has_clock=has_clock
        ),
        _select_indicators(telemetry.plants, MATCH_TICK_KEYS, is_plant=F.lit(True)),
        _select_indicators(telemetry.deaths, MATCH_TICK_KEYS, is_death=F.lit(True)),
    ]
    counts_by_tick = (
        stack(indicator_dfs)
        .groupBy(*MATCH_TICK_KEYS)
        .agg(
            F.count_if("is_state").alias("states"),
            F.count_if("has_clock").alias("clocks"),
            F.count_if("is_plant").alias("plants"),
            F.count_if("is_death").alias("deaths"),
        )
    )
    return _select_indicators(
        counts_by_tick,
        ["match_id"],
        has_ticks=F.col("states") > 0,
        plants_without_clock=F.when(F.col("clocks") == 0, F.col("plants")),
        deaths_without_state=F.when(F.col("states") == 0, F.col("deaths")),
    )


def build_validation_report(telemetry: Telemetry) -> DataFrame:
    """Return one row of check results and overall status for each match found in any table.

    ``reasons`` lists why a match is not ``accepted``. A match with no plants is still valid.
    """
    match_keys = ["match_id"]
    round_number = F.col("round")
    is_unnumbered = round_number.isNull().cast("bigint")
    indicator_dfs = [
        _select_indicators(
            telemetry.headers,
            match_keys,
            has_header=F.lit(True),
            is_demo=is_recording(),
        ),
        _select_indicators(
            telemetry.starts, match_keys, has_first_round=round_number == 1
        ),
        _select_indicators(
            telemetry.ends,
            match_keys,
            has_round_end=round_number > 1,
            unnumbered_ends=is_unnumbered,
        ),
        _compute_tick_indicators(telemetry),
    ]
    flags = [(F.count_if(name) > 0).alias(name) for name in REQUIREMENTS]
    counts = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in (*ERROR_CHECKS, *WARNING_CHECKS)
    ]
    report = stack(indicator_dfs).groupBy("match_id").agg(*flags, *counts)
    reasons = F.array(
        *(F.when(~F.col(name), reason) for name, reason in REQUIREMENTS.items()),
        *(F.when(F.col(name) > 0, name) for name in ERROR_CHECKS),
    )
    return report.withColumn("reasons", F.array_compact(reasons)).withColumn(
        "accepted", F.size("reasons") == 0
    )
