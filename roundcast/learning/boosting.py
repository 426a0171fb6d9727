"""Train gradient-boosted trees on encoded features and use them to score rows."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roundcast.learning.encoding import KILL_COLUMNS, ModelColumns
from roundcast.learning.parameters import TreeParameters
from roundcast.learning.shared_passes import BinnedRows, Fit
from roundcast.learning.thresholds import find_candidate_thresholds
from roundcast.learning.tree_tables import to_mllib_model
from roundcast.sources.scratch import checkpoint

# MLlib does not support missing values. A sentinel below all real values lets a split isolate them.
MISSING_SENTINEL = -1e30
# Each tree level is a Spark job, so partitions must be large enough to offset scheduling overhead.
MIN_ROWS_PER_PARTITION = 25_000
MAX_ROWS_PER_PARTITION = 1_000_000
MAX_CONCURRENT_FITS = 12
# MLlib has lower startup overhead per pass, but a much higher cost per row.
MAX_MLLIB_ROWS = 150_000

Job = TypeVar("Job")
Result = TypeVar("Result")


def feature_array(columns: ModelColumns = KILL_COLUMNS) -> Column:
    """Assemble the ordered feature array from the output of `CodeTables.with_features`."""
    cast_exprs = (
        f"CAST(`{columns.source(name)}` AS DOUBLE)" for name in columns.features
    )
    return F.array(
        *(
            F.expr(f"coalesce(nanvl({expr}, NULL), {MISSING_SENTINEL})")
            for expr in cast_exprs
        )
    )


def with_feature_vector(df: DataFrame, array: Column) -> DataFrame:
    """Add the ``features`` vector, treating category codes as ordinary numeric features."""
    return df.withColumn("features", array_to_vector(array))


def with_probability(df: DataFrame, model: GBTClassificationModel) -> DataFrame:
    """Score rows, replacing the ``features`` vector with the ``probability`` of a T win."""
    output_params = {
        model.probabilityCol: "_probabilities",
        model.rawPredictionCol: "",
        model.predictionCol: "",
    }
    return (
        model.transform(df, output_params)
        .withColumn("probability", vector_to_array(F.col("_probabilities"))[1])
        .drop("features", "_probabilities")
    )


def choose_partition_count(n_rows: int) -> int:
    """Choose a partition count so that partition count and size both grow with the row count.

    Bagging is seeded per partition, so the result must not depend on the number of cores.
    """
    balanced_count = math.ceil(math.sqrt(n_rows / MIN_ROWS_PER_PARTITION))
    return max(1, balanced_count, math.ceil(n_rows / MAX_ROWS_PER_PARTITION))


def prepare_training_rows(
    df: DataFrame, n_rows: int, columns: ModelColumns, fold: Column
) -> DataFrame:
    """Repartition encoded rows evenly and checkpoint their ``features``, ``label`` and ``fold``.

    Boosting matches rows to residuals by position, so row order must be stable after an executor
    is lost. A shuffle alone does not guarantee this.
    """
    repartitioned = df.repartition(
        choose_partition_count(n_rows), "row_id"
    ).sortWithinPartitions("row_id")
    selected = repartitioned.select(
        feature_array(columns), F.col(columns.label).cast("int"), fold
    )
    return checkpoint(selected.toDF("features", "label", "fold"))


def _fit_mllib_equivalent(
    training_df: DataFrame, n_rows: int, parameters: TreeParameters
) -> GBTClassificationModel:
    """Fit the same trees as MLlib, except for tie-breaking between splits of equal gain."""
    edges = find_candidate_thresholds(
        training_df, n_rows, parameters.max_bin, parameters.random_state
    )
    depthwise_parameters = replace(
        parameters, max_depth=parameters.depth, num_leaves=2**parameters.depth
    )
    trees = BinnedRows(training_df, edges).fit(
        Fit(depthwise_parameters, first_order=True)
    )
    return to_mllib_model(training_df.sparkSession, trees, edges)


def fit_trees(
    df: DataFrame, parameters: TreeParameters, columns: ModelColumns = KILL_COLUMNS
) -> GBTClassificationModel:
    """Fit on encoded rows with a ``row_id``, using MLlib or `BinnedRows` for options MLlib lacks.

    Large tables also use `BinnedRows` to fit equivalent trees, unless rows or features are sampled.
    """
    is_labelled = F.col(columns.label).cast("int").isin(0, 1)
    n_rows, n_labelled = df.agg(F.count("*"), F.count_if(is_labelled)).first()
    if n_rows == 0:
        raise ValueError("there are no rows to train on")
    training_df = prepare_training_rows(df, n_rows, columns, fold=F.lit(0))
    if parameters.suits_mllib and parameters.is_exhaustive and n_rows > MAX_MLLIB_ROWS:
        if n_labelled < n_rows:
            raise ValueError(
                f"{n_rows - n_labelled} rows have a label that is neither 0 nor 1"
            )
        return _fit_mllib_equivalent(training_df, n_rows, parameters)
    if parameters.suits_mllib:
        return parameters.estimator(n_rows).fit(
            with_feature_vector(training_df, F.col("features"))
        )
    binned = BinnedRows(training_df)
    return to_mllib_model(df.sparkSession, binned.fit(Fit(parameters)), binned.edges)


def fit_concurrently(
    spark: SparkSession,
    n_rows: int,
    fit: Callable[[Job], Result],
    jobs: Iterable[Job],
    disjoint: bool = False,
) -> list[Result]:
    """Run distributed fits concurrently to use cores that would otherwise be idle.

    Each fit caches its own binned copy of the data, so concurrency decreases as the data grows.
    ``disjoint`` fits train on non-overlapping subsets and are capped only by `MAX_CONCURRENT_FITS`.
    """
    capacity = (
        4 * spark.sparkContext.defaultParallelism // choose_partition_count(n_rows)
    )
    max_workers = (
        MAX_CONCURRENT_FITS if disjoint else max(1, min(capacity, MAX_CONCURRENT_FITS))
    )
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit), job) for job in jobs
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
