"""Skew-resistant running sums, row numbers and lags within groups of any size.

A window function processes each group in a single task, which does not scale for skewed keys, such
as a model that made a third of all predictions or a player who is in every match. These operators
split each group into consecutive *blocks*. Windows run within a block, and values carried over from
preceding blocks come from a summary table with one row per block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roundcast.sources.scratch import checkpoint, stage

BLOCK = "_block"
# About two minutes of play: a round or two.
TICKS_PER_BLOCK = 8192
# State rows are much larger during a sort than on disk, so use several tasks per input split.
SORTS_PER_SPLIT = 3


def tick_block() -> Column:
    """Return the index of the fixed-width block containing each row's ``tick``."""
    return F.expr(f"tick div {TICKS_PER_BLOCK}")


def with_range_blocks(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Range-partition by ``order`` into similarly sized blocks and add their ID as `BLOCK`.

    Range boundaries are resampled on each evaluation. Callers that read the result more than once
    must checkpoint it to keep block assignments consistent.
    """
    return rows.repartitionByRange(*order).withColumn(BLOCK, F.spark_partition_id())


def _preceding_rows_window(
    partition: Sequence[Column | str], order: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def sum_before(
    value: Column, partition: Sequence[str], order: Sequence[Column | str]
) -> Column:
    """Sum the preceding rows of a partition, which must hold one block or one row per block."""
    return F.coalesce(
        F.sum(value).over(_preceding_rows_window(partition, order)), F.lit(0)
    )


def _with_group_block_key(
    rows: DataFrame, keys: Sequence[str], block: Column
) -> DataFrame:
    """Add ``_cell``, a struct of each row's group and block, as a null-safe join key."""
    group_key = F.struct(*keys) if keys else F.lit(0)
    return rows.withColumn(
        "_cell", F.struct(group_key.alias("group"), block.alias("block"))
    )


def with_running_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    columns: Sequence[str],
    block: Column | None = None,
) -> DataFrame:
    """Add ``<column>_before``, the group's exclusive running sum, and ``<column>_total``.

    ``block`` must be non-decreasing in ``order``. If omitted, blocks come from range partitioning;
    rows that tie in ``order`` share a block, so pre-aggregate repeated values to avoid skew.
    """
    input_cols = rows.columns
    if block is None:
        rows = checkpoint(with_range_blocks(rows, *keys, *order))
        block = F.col(BLOCK)
    rows = _with_group_block_key(rows, keys, block)

    group_window = Window.partitionBy("_cell.group")
    offsets = rows.groupBy("_cell").agg(*(F.sum(name).alias(name) for name in columns))
    for name in columns:
        offset = sum_before(F.col(name), ["_cell.group"], ["_cell.block"])
        sums = {
            f"_{name}_offset": offset,
            f"{name}_total": F.sum(name).over(group_window),
        }
        offsets = offsets.withColumns(sums).drop(name)

    def prefix_sum(name: str) -> Column:
        return F.col(f"_{name}_offset") + sum_before(F.col(name), ["_cell"], order)

    return rows.join(offsets, "_cell", "left").select(
        *input_cols,
        *(prefix_sum(name).alias(f"{name}_before") for name in columns),
        *(f"{name}_total" for name in columns),
    )


def with_position(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a consecutive, zero-based row number within each group."""
    running_counts = with_running_sums(
        rows.withColumn("_one", F.lit(1)), keys, order, ["_one"]
    )
    return running_counts.select(*rows.columns, F.col("_one_before").alias(name))


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    column: str,
    block: Column,
) -> DataFrame:
    """Add ``previous``: the last non-null value of ``column`` among the group's preceding rows.

    ``block`` must be non-decreasing in ``order``.
    """
    input_cols = rows.columns
    rows = _with_group_block_key(rows, keys, block)
    sort_key = F.when(F.col(column).isNotNull(), F.struct(*order))
    preceding_blocks = _preceding_rows_window(["_cell.group"], ["_cell.block"])
    carryover = (
        rows.groupBy("_cell")
        .agg(F.max_by(column, sort_key).alias("_last"))
        .select(
            "_cell",
            F.last("_last", ignorenulls=True).over(preceding_blocks).alias("_carried"),
        )
    )
    previous_in_block = F.last(column, ignorenulls=True).over(
        _preceding_rows_window(["_cell"], order)
    )
    previous = F.coalesce(previous_in_block, "_carried").alias("previous")
    return rows.join(carryover, "_cell", "left").select(*input_cols, previous)


def _repartition_by_block(states: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `BLOCK` and repartition by keys and block, scaling the partition count with the input."""
    min_partitions = int(states.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(min_partitions, SORTS_PER_SPLIT * states.rdd.getNumPartitions())
    return states.withColumn(BLOCK, tick_block()).repartition(
        n_partitions, *keys, BLOCK
    )


def pair_consecutive_states(
    states: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    step: Column | None = None,
) -> DataFrame:
    """Pair consecutive states in each time series as structs ``earlier`` and ``later``.

    A series must have one state per tick; exact duplicates are allowed. The pairs are materialized,
    so they are cheap to reread. If ``step``, a struct computed from ``earlier`` and ``later``, is
    given, its fields replace those two columns, and pairs for which it is null are dropped.

    States are sorted only once, after the shuffle. The first and last state of each block are
    staged alongside its pairs and used to build the pairs that cross block boundaries.
    """
    fields = ["tick", *columns]
    step = F.struct("earlier", "later") if step is None else step
    block_window = Window.partitionBy(*keys, BLOCK).orderBy(*fields)
    lagged = _repartition_by_block(states.select(*keys, *fields), keys).select(
        "*",
        F.struct(
            *(F.lag(name).over(block_window).alias(name) for name in fields)
        ).alias("earlier"),
        F.lag(F.lit(False), default=True).over(block_window).alias("is_first"),
        F.lead(F.lit(False), default=True).over(block_window).alias("is_last"),
    )
    # Added after the window, so that the sort does not hold each state twice.
    lagged = lagged.withColumn("later", F.struct(*fields))
    is_pair = ~F.col("is_first") & (F.col("earlier") != F.col("later"))
    boundary_state = F.when(
        F.col("is_first") | F.col("is_last"), F.struct(BLOCK, "later")
    )
    candidates = lagged.select(
        *keys, F.when(is_pair, step).alias("step"), boundary_state.alias("edge")
    )
    intra_block_steps = stage(
        candidates.dropna(how="all", subset=["step", "edge"]), "steps"
    )

    series_window = Window.partitionBy(*keys).orderBy(BLOCK, "later")
    cross_block_steps = (
        intra_block_steps.filter(F.col("edge").isNotNull())
        .select(*keys, "edge.*")
        .withColumn("earlier", F.lag("later").over(series_window))
        .withColumn(
            "same_block", F.lag(BLOCK).over(series_window).eqNullSafe(F.col(BLOCK))
        )
        .filter(F.col("earlier").isNotNull() & ~F.col("same_block"))
        .select(*keys, step.alias("step"))
    )
    steps = intra_block_steps.drop("edge").union(stage(cross_block_steps, "steps"))
    return steps.filter(F.col("step").isNotNull()).select(*keys, "step.*")
