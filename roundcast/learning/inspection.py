"""Feature importance and loss curves for fitted models."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roundcast.evaluation.metrics import summarize
from roundcast.learning.boosting import (
    feature_array,
    with_feature_vector,
    with_probability,
)
from roundcast.learning.model import WinModel, get_latest_version_path
from roundcast.learning.tree_tables import read_nodes
from roundcast.operators.ordered import with_position
from roundcast.operators.sampling import SEED, shuffle_key
from roundcast.sources.scratch import checkpoint


def compute_split_importance(
    spark: SparkSession, model_path: str, top_n: int = 20
) -> DataFrame:
    """Rank a saved model's features by the number of tree nodes that split on them."""
    splits = read_nodes(
        spark, f"{get_latest_version_path(spark, model_path)}/trees"
    ).filter("left >= 0")
    counts = dict(splits.groupBy("feature").count().collect())
    features = WinModel.load(spark, model_path).codes.columns.features
    by_name = {name: counts.get(index, 0) for index, name in enumerate(features)}
    ranking = sorted(by_name, key=lambda name: (-by_name[name], name))[:top_n]
    return spark.createDataFrame(
        [
            (name, by_name[name], sum(counts.values()), rank)
            for rank, name in enumerate(ranking, 1)
        ],
        "feature string, split_count bigint, total_splits bigint, importance_rank int",
    )


def compute_permutation_importance(
    model: WinModel, validation_df: DataFrame, seed: int = SEED
) -> DataFrame:
    """Compute the drop in AUC when each feature's values are permuted across rows.

    Two independent random orderings are joined by position to give each row replacement values.
    That permutation is reused for all features, and all variants are scored in a single pass.
    """
    columns = model.codes.columns
    n_features = len(model.codes.columns.features)
    encoded_df = model.codes.with_features(validation_df)
    df = encoded_df.select("row_id", columns.label, feature_array(columns))
    df = checkpoint(df.toDF("row_id", "label", "own"))

    def with_random_position(order_seed: int) -> DataFrame:
        return with_position(
            df, [], [shuffle_key("row_id", order_seed), "row_id"], "position"
        )

    permuted_df = with_random_position(seed + 1).select(
        "position", F.col("own").alias("donated")
    )
    permuted_index = F.col("swapped")
    variant_features = F.array(
        *(
            F.expr(f"if(swapped = {i}, donated[{i}], own[{i}])")
            for i in range(n_features)
        )
    )
    variants = (
        with_random_position(seed + 2)
        .join(permuted_df, "position")
        .withColumn("swapped", F.explode(F.sequence(F.lit(-1), F.lit(n_features - 1))))
    )
    predictions = with_probability(
        with_feature_vector(variants, variant_features), model.trees
    )
    # All variants have the same row count, so one window partition holds their 17 summary rows.
    base_auc = F.max(F.when(permuted_index == -1, F.col("auc"))).over(
        Window.partitionBy("n_rows")
    )
    return (
        summarize(predictions, ["swapped"])
        .withColumn("base_auc", base_auc)
        .filter(permuted_index >= 0)
        .select(
            F.get(F.lit(list(columns.features)), permuted_index).alias("feature"),
            F.col("n_rows").alias("n_validation"),
            "base_auc",
            F.col("auc").alias("shuffled_auc"),
            (F.col("base_auc") - F.col("auc")).alias("auc_drop"),
        )
    )


def compute_loss_curve(
    model: WinModel, train_df: DataFrame, validation_df: DataFrame
) -> DataFrame:
    """Compute log loss after each tree and flag the tree count with the lowest validation loss."""

    def compute_losses(kills: DataFrame) -> list[float]:
        columns = model.codes.columns
        vectors = with_feature_vector(
            model.codes.with_features(kills), feature_array(columns)
        )
        labeled_df = vectors.select("features", F.col(columns.label).alias("label"))
        # MLlib reports the deviance, which is twice the log loss.
        deviances = model.trees.evaluateEachIteration(labeled_df)
        return [deviance / 2 for deviance in deviances]

    train_losses = compute_losses(train_df)
    validation_losses = compute_losses(validation_df)
    best_index = validation_losses.index(min(validation_losses))
    return train_df.sparkSession.createDataFrame(
        [
            (i + 1, train_losses[i], loss, i == best_index)
            for i, loss in enumerate(validation_losses)
        ],
        "n_trees int, train_log_loss double, validation_log_loss double, is_best boolean",
    )
