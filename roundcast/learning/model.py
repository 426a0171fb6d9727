"""The round-win model: gradient-boosted trees and the category encodings they were trained with."""

import json
from dataclasses import asdict, dataclass

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundcast.extraction.kills import DEFAULT_OPTIONS, FeatureOptions
from roundcast.functions.game import flag
from roundcast.functions.scores import predicts_t_win
from roundcast.learning.boosting import (
    feature_array,
    fit_trees,
    with_feature_vector,
    with_probability,
)
from roundcast.learning.encoding import KILL_COLUMNS, CodeTables, ModelColumns
from roundcast.learning.parameters import TreeParameters
from roundcast.sources import files
from roundcast.sources.schemas import SchemaError


def get_latest_version_path(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest fully written model version under ``path``."""
    markers = files.glob(spark, f"{path}/version-*/parameters/{files.SUCCESS_MARKER}")
    if not markers:
        raise FileNotFoundError(f"no saved model at {path}")
    return markers[-1].rsplit("/", 2)[0]


@dataclass(frozen=True)
class WinModel:
    """Predicts the probability that T wins the round from batch or streaming kill features."""

    codes: CodeTables
    trees: GBTClassificationModel
    parameters: TreeParameters
    options: FeatureOptions = DEFAULT_OPTIONS

    @classmethod
    def fit(
        cls,
        kills: DataFrame,
        parameters: TreeParameters | None = None,
        codes: CodeTables | None = None,
        options: FeatureOptions = DEFAULT_OPTIONS,
    ) -> "WinModel":
        """Train on rows that have a ``row_id`` and were extracted with ``options``.

        ``codes`` defines the encodings and input columns. If omitted, it is fitted on ``kills``.
        """
        codes = codes or CodeTables.fit(kills)
        parameters = parameters or TreeParameters()
        codes.columns.require_label(kills)
        trees = fit_trees(codes.with_features(kills), parameters, codes.columns)
        return cls(codes, trees, parameters, options)

    def refit(self, kills: DataFrame) -> "WinModel":
        """Return a model with the same settings, refitting the encodings and trees on ``kills``."""
        codes = CodeTables.fit(kills, self.codes.columns)
        return WinModel.fit(kills, self.parameters, codes, self.options)

    def require_options(self, options: FeatureOptions) -> None:
        """Raise `SchemaError` if the feature options differ from those used in training."""
        if options != self.options:
            raise SchemaError(
                f"the model takes features with {self.options}, not {options}"
            )

    def score(self, kills: DataFrame) -> DataFrame:
        """Add ``probability`` and a 0/1 ``prediction``. Handles missing and unseen values."""
        encoded = self.codes.with_features(kills)
        vectors = with_feature_vector(encoded, feature_array(self.codes.columns))
        scored = with_probability(vectors, self.trees)
        return scored.select(
            *kills.columns, "probability", flag(predicts_t_win()).alias("prediction")
        )

    def save(self, path: str) -> None:
        """Save this model as the latest version under ``path``.

        Each save writes a new version directory, which is committed by its final write. A failed
        save therefore leaves the previous version active, never new encodings with old trees.
        """
        spark = self.codes.table.sparkSession
        existing_versions = files.glob(spark, f"{path}/version-[0-9]*")
        version = (
            int(existing_versions[-1].rsplit("-", 1)[1]) + 1 if existing_versions else 1
        )
        version_path = f"{path}/version-{version:06d}"
        self.codes.save(f"{version_path}/codes")
        self.trees.save(f"{version_path}/trees")
        input_settings = {
            "columns": asdict(self.codes.columns),
            "options": asdict(self.options),
        }
        settings = F.lit(json.dumps(asdict(self.parameters) | input_settings))
        writer = files.marked_writer(spark.range(1, numPartitions=1).select(settings))
        writer.text(f"{version_path}/parameters")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "WinModel":
        """Load the latest model version under ``path``."""
        version_path = get_latest_version_path(spark, path)
        settings = json.loads(
            spark.read.text(f"{version_path}/parameters").first().value
        )
        label, *names = settings.pop("columns", asdict(KILL_COLUMNS)).values()
        options = FeatureOptions(**settings.pop("options", {}))
        return cls(
            CodeTables.load(
                spark, f"{version_path}/codes", ModelColumns(label, *map(tuple, names))
            ),
            GBTClassificationModel.load(f"{version_path}/trees"),
            TreeParameters.of(settings),
            options,
        )
