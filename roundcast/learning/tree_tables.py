"""Read and write boosted trees in MLlib's Parquet model format."""

import json
import time
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundcast.learning.grove import LEAF, Grove
from roundcast.sources import files
from roundcast.sources.scratch import new_scratch_path

# MLlib's margin, the weighted sum of its tree predictions, is half the log odds.
_LOG_ODDS_PER_MARGIN = 2

_NODE_DATA_EXPR = """struct(
    CAST(id AS INT) AS id, value AS prediction, 0D AS impurity,
    array(n_rows, n_rows * value, n_rows * value * value) AS impurityStats,
    CAST(n_rows AS BIGINT) AS rawCount, gain / greatest(n_rows, 1) AS gain,
    CAST(left AS INT) AS leftChild, CAST(if(left < 0, left, left + 1) AS INT) AS rightChild,
    struct(
        CAST(feature AS INT) AS featureIndex,
        if(left < 0, array(), array(threshold)) AS leftCategoriesOrThreshold,
        -1 AS numCategories) AS split)"""


def read_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Read saved tree nodes. Rows at or below ``threshold`` go left; ``value`` is in log odds."""
    weights = spark.read.parquet(f"{path}/treesMetadata").toDF(
        "treeID", "metadata", "weight"
    )
    node = F.col("nodeData")
    return (
        spark.read.parquet(f"{path}/data")
        .join(weights, "treeID")
        .select(
            F.col("treeID").alias("tree"),
            node["id"].alias("id"),
            node["leftChild"].alias("left"),
            node["rightChild"].alias("right"),
            node["split"]["featureIndex"].alias("feature"),
            F.get(node["split"]["leftCategoriesOrThreshold"], 0).alias("threshold"),
            node["rawCount"].alias("n_rows"),
            (_LOG_ODDS_PER_MARGIN * F.col("weight") * node["prediction"]).alias(
                "value"
            ),
        )
    )


def _build_node_table(
    grove: Grove, tree_offset: int, edges: Sequence[np.ndarray]
) -> pa.Table:
    """Build the node table for one boosting round, with IDs starting at 0 in each tree."""
    order = np.argsort(grove.tree, kind="stable")
    node_ids = np.argsort(order) - np.searchsorted(grove.tree[order], grove.tree)
    splits = zip(grove.feature.tolist(), grove.cut.tolist(), strict=True)
    return pa.table(
        {
            "tree": tree_offset + grove.tree,
            "id": node_ids,
            "left": np.where(grove.left == LEAF, LEAF, node_ids[grove.left]),
            "feature": grove.feature,
            "threshold": [
                0.0 if index == LEAF else edges[index][cut] for index, cut in splits
            ],
            "n_rows": grove.sums[0],
            "gain": grove.gain,
            "value": grove.values(),
        }
    )


def to_mllib_model(
    spark: SparkSession, groves: Sequence[Grove], edges: Sequence[np.ndarray]
) -> GBTClassificationModel:
    """Convert trees trained on binned data to an MLlib model that scores raw values in the JVM."""
    tree_offsets = np.cumsum([0, *(grove.n_trees for grove in groves)])
    n_trees = int(tree_offsets[-1])
    path = new_scratch_path(spark, "trees")

    def build_metadata(class_name: str, **extra: int) -> str:
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.{class_name}",
                "timestamp": round(1000 * time.time()),
                "sparkVersion": spark.version,
                "uid": class_name.rsplit(".", 1)[1],
                "paramMap": {},
                "defaultParamMap": {"impurity": "variance"},
                **extra,
            }
        )

    rounds = zip(groves, tree_offsets[:-1], strict=True)
    nodes = pa.concat_tables(
        _build_node_table(grove, offset, edges) for grove, offset in rounds
    )
    nodes_df = spark.createDataFrame(nodes).selectExpr(
        "CAST(tree AS INT)", _NODE_DATA_EXPR
    )
    nodes_df.toDF("treeID", "nodeData").write.parquet(f"{path}/data")
    spark.range(n_trees, numPartitions=1).select(
        F.col("id").cast("int").alias("treeID"),
        F.lit(build_metadata("regression.DecisionTreeRegressionModel")).alias(
            "metadata"
        ),
        F.lit(1 / _LOG_ODDS_PER_MARGIN).alias("weights"),
    ).write.parquet(f"{path}/treesMetadata")
    sizes = {"numFeatures": len(edges), "numTrees": n_trees}
    model_metadata = build_metadata("classification.GBTClassificationModel", **sizes)
    files.write_bytes(spark, f"{path}/metadata/part-00000", model_metadata.encode())
    return GBTClassificationModel.load(path)
