"""Experiments that evaluate design choices of the win model."""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundcast.functions.game import site_code_without_lookahead
from roundcast.learning.boosting import fit_concurrently
from roundcast.learning.encoding import LABEL, CodeTables, ModelColumns
from roundcast.learning.model import WinModel
from roundcast.learning.parameters import TreeParameters
from roundcast.learning.training import Holdout, train_on_columns
from roundcast.operators.sampling import TRAIN, with_group_holdout, with_holdout
from roundcast.operators.stacking import stack
from roundcast.sources.scratch import stage

NEUTRAL_PROBABILITY = 0.5
STATE_COLUMNS = ModelColumns(
    LABEL,
    ("t_alive", "ct_alive", "is_bomb_planted", "round_time_left", "map"),
    ("map",),
)


def predict_win_curves(
    timeline: DataFrame, headers: DataFrame, parameters: TreeParameters | None = None
) -> DataFrame:
    """Predict T's win probability at every tick of a state timeline, with a match-level holdout."""
    maps = headers.select("match_id", F.col("map_name").alias("map"))
    states = stage(timeline.join(maps, "match_id", "left"), "states")
    split_df = with_group_holdout(states, ["match_id"])
    codes = CodeTables.fit(split_df, STATE_COLUMNS)
    train_df = split_df.filter(F.col("split") == TRAIN)
    if train_df.isEmpty():
        return codes.with_codes(split_df).withColumn(
            "probability", F.lit(NEUTRAL_PROBABILITY)
        )
    model = train_on_columns(train_df, STATE_COLUMNS, parameters, codes)
    return codes.with_codes(model.score(split_df))


def predict_per_map(
    kills: DataFrame, parameters: TreeParameters | None = None, min_share: float = 0.05
) -> DataFrame:
    """Score each kill with a per-map model, since positions are not comparable across maps.

    Only maps with at least ``min_share`` of the rows get their own model, which bounds the number
    of models. The remaining rows share a fallback model and have a null ``model_map``.
    """
    codes = CodeTables.fit(kills)
    n_rows = kills.count()
    threshold = Fraction(str(min_share))
    is_common = F.col("n_rows") * threshold.denominator >= n_rows * threshold.numerator
    maps = codes.table.filter(
        (F.col("column_name") == "map") & F.col("value").isNotNull()
    )
    common_maps = [row.value for row in maps.filter(is_common).collect()]
    model_map = F.when(F.col("map").isin(common_maps), F.col("map"))
    split_df = with_holdout(kills).withColumn("model_map", model_map)

    def fit_and_score(map_name: str | None) -> DataFrame:
        map_df = split_df.filter(F.col("model_map").eqNullSafe(map_name))
        train_df = map_df.filter(F.col("split") == TRAIN)
        if train_df.isEmpty():
            return map_df.withColumn("probability", F.lit(NEUTRAL_PROBABILITY))
        return WinModel.fit(train_df, parameters, codes).score(map_df)

    model_maps = [*common_maps, None]
    scored = fit_concurrently(
        kills.sparkSession, n_rows, fit_and_score, model_maps, disjoint=True
    )
    return stack(scored).select("row_id", "model_map", "split", LABEL, "probability")


def _validate_variants(
    kills: DataFrame,
    variants: Mapping[str, DataFrame],
    parameters: TreeParameters | None,
) -> DataFrame:
    """Fit and validate a model per feature table variant. Each must have a ``split`` column."""
    codes = CodeTables.fit(kills)
    n_rows = kills.count()

    def validate(name: str) -> DataFrame:
        trained = Holdout(variants[name], codes).train(parameters)
        return trained.summary.select(
            F.lit(name).alias("variant"),
            F.lit(n_rows).cast("bigint").alias("n_rows"),
            F.col("n_rows").alias("n_validation"),
            "auc",
            "log_loss",
        )

    return stack(fit_concurrently(kills.sparkSession, n_rows, validate, variants))


def measure_site_leakage(
    kills: DataFrame, parameters: TreeParameters | None = None
) -> DataFrame:
    """Compare validation metrics with and without the bomb site being known before the plant.

    Whole recordings are held out, so no round appears in both training and validation data.
    """
    split_df = with_group_holdout(kills, ["demo_file"])
    no_lookahead_df = split_df.withColumn("bomb_site", site_code_without_lookahead())
    n_changed = kills.filter(
        site_code_without_lookahead() != F.col("bomb_site")
    ).count()
    rows_changed = (
        F.when(F.col("variant") == "as_recorded", 0).otherwise(n_changed).cast("bigint")
    )
    variants = {"as_recorded": split_df, "known_at_kill": no_lookahead_df}
    return _validate_variants(kills, variants, parameters).select(
        "variant",
        "n_rows",
        rows_changed.alias("rows_changed"),
        "n_validation",
        "auc",
        "log_loss",
    )


def measure_split_leakage(
    kills: DataFrame, parameters: TreeParameters | None = None
) -> DataFrame:
    """Compare validation metrics for holdouts by kill, by round and by recording.

    All kills in a round share its label, so splitting by kill can leak labels and inflate the
    metrics. The gap between the variants measures that leakage.
    """
    variants = {
        "by_kill": with_holdout(kills),
        "by_round": with_group_holdout(kills, ["demo_file", "round"]),
        "by_recording": with_group_holdout(kills, ["demo_file"]),
    }
    return _validate_variants(kills, variants, parameters)
