"""Range joins and as-of joins on match ticks.

Ticks reset in every match, so every join key includes ``match_id``. A *span* is the interval
``(start_tick, end_tick]``. Rows are joined only within short blocks of ticks, which keeps the
cost linear in match length and distributes very long matches across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roundcast.operators.ordered import (
    BLOCK,
    TICKS_PER_BLOCK,
    tick_block,
    with_previous,
    with_running_sums,
)

MATCH_TICK_KEYS = ["match_id", "tick"]
# Block width in the span index stays roughly constant for this many blocks (about 1.5 days).
_FIXED_WIDTH_BLOCKS = 1024


def filter_to_event_ticks(df: DataFrame, *event_dfs: DataFrame) -> DataFrame:
    """Keep the rows whose match and tick occur in one of the event tables."""
    event_ticks = event_dfs[0].select(*MATCH_TICK_KEYS)
    for event_df in event_dfs[1:]:
        event_ticks = event_ticks.union(event_df.select(*MATCH_TICK_KEYS))
    return df.join(event_ticks, MATCH_TICK_KEYS, "left_semi")


def _index_block(tick_col: str) -> Column:
    """Return a tick's block in the span index.

    Far beyond any realistic match length, block widths grow geometrically, so a span with a
    corrupt tick covers at most 30,000 blocks.
    """
    linear_range = _FIXED_WIDTH_BLOCKS * TICKS_PER_BLOCK
    return F.expr(
        f"floor({_FIXED_WIDTH_BLOCKS} * log1p(greatest({tick_col}, 0) / {linear_range}))"
    )


def _build_span_index(spans: DataFrame, prefer: str) -> DataFrame:
    """Split each block into disjoint intervals ``(_after, _until]`` with their preferred span."""
    span_cols = [
        prefer,
        *(name for name in spans.columns if name not in ("match_id", prefer)),
    ]
    start_block = _index_block("start_tick")
    end_block = _index_block("end_tick")
    # Deduplicate spans covering the same part of a block to keep the collected array small.
    spans_by_block = (
        spans.filter(F.col("start_tick") < F.col("end_tick"))
        .withColumn(BLOCK, F.explode(F.sequence(start_block, end_block)))
        .groupBy(
            "match_id",
            BLOCK,
            F.when(start_block == F.col(BLOCK), F.col("start_tick")),
            F.when(end_block == F.col(BLOCK), F.col("end_tick")),
        )
        .agg(F.min(F.struct(*span_cols)).alias("span"))
        .groupBy("match_id", BLOCK)
        .agg(F.collect_list("span").alias("spans"))
    )
    boundaries = F.sort_array(F.array_union("spans.start_tick", "spans.end_tick"))
    covering_spans = (
        "filter(spans, span -> span.start_tick < _until AND _until <= span.end_tick)"
    )
    return (
        spans_by_block.withColumn("cuts", boundaries)
        .select("*", F.posexplode("cuts").alias("n", "_until"))
        .selectExpr(
            "match_id AS _match_id",
            BLOCK,
            "get(cuts, n - 1) AS _after",
            "_until",
            f"explode(slice(sort_array({covering_spans}), 1, 1)) AS _span",
        )
    )


def join_spans(
    points: DataFrame, spans: DataFrame, prefer: str, how: str = "inner"
) -> DataFrame:
    """Range join each point to the span containing its tick. ``how`` is 'inner' or 'left'.

    Where spans overlap, the one with the lowest ``prefer`` value is chosen. Overlaps are resolved
    before joining, so the points need only one join and are never duplicated.
    """
    join_condition = (
        (F.col("match_id") == F.col("_match_id"))
        & (_index_block("tick") == F.col(BLOCK))
        & (F.col("_after") < F.col("tick"))
        & (F.col("tick") <= F.col("_until"))
    )
    joined = points.join(_build_span_index(spans, prefer), join_condition, how)
    return joined.select(*points.columns, "_span.*")


def as_of_candidates(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prune a large ``right`` table to the distinct rows that `as_of_join` could match.

    Keeps the rows in the same block as a left row, plus the last row of each remaining block.
    """
    block_keys = [*keys, BLOCK]
    left_blocks = left.select(
        *keys, tick_block().alias(BLOCK), F.lit(True).alias("_asked")
    ).distinct()
    return (
        right.withColumn(BLOCK, tick_block())
        .join(left_blocks, block_keys, "left")
        .groupBy(*block_keys, F.when(F.col("_asked"), F.col("tick")))
        .agg(F.max_by(F.struct(*right.columns), "tick").alias("_row"))
        .select("_row.*")
    )


def as_of_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join each left row to the latest right row with the same keys at or before its tick.

    ``right`` must have one row per key and tick; exact duplicates are allowed. All its other
    columns are added, and are null for unmatched left rows.
    """
    join_keys = [*keys, "tick"]
    payload = F.struct(*(name for name in right.columns if name not in join_keys))
    right_rows = right.select(
        *join_keys, F.lit(False).alias("_asks"), payload.alias("_payload")
    )
    left_keys = left.select(*join_keys).distinct().withColumn("_asks", F.lit(True))
    timeline = right_rows.unionByName(left_keys, allowMissingColumns=True)
    forward_filled = with_previous(
        timeline, keys, ["tick", "_asks"], "_payload", tick_block()
    )
    return left.join(
        forward_filled.filter("_asks").select(*join_keys, "previous.*"),
        join_keys,
        "left",
    )


def count_events_up_to(events: DataFrame, query_ticks: DataFrame) -> DataFrame:
    """Return ``n_events``, the match's event count at or before each distinct query tick.

    The event count for any span is the difference of two such counts, even when spans overlap.
    """
    tagged_ticks = events.select(
        *MATCH_TICK_KEYS, F.lit(1).alias("events"), F.lit(False).alias("asks")
    ).union(query_ticks.select(*MATCH_TICK_KEYS, F.lit(0), F.lit(True)))
    timeline = tagged_ticks.groupBy(*MATCH_TICK_KEYS).agg(
        F.sum("events").alias("events"), F.max("asks").alias("asks")
    )
    running_counts = with_running_sums(
        timeline, ["match_id"], ["tick"], ["events"], tick_block()
    )
    n_events = F.col("events_before") + F.col("events")
    return running_counts.filter("asks").select(
        *MATCH_TICK_KEYS, n_events.alias("n_events")
    )
