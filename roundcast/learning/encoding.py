"""Encode a table as numeric model features, using the 16 kill features by default."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from roundcast.functions import game
from roundcast.operators.lookup import join_lookup, row_bytes
from roundcast.operators.ordered import with_position
from roundcast.sources import files
from roundcast.sources.schemas import SchemaError, nan_to_null
from roundcast.sources.scratch import checkpoint
from roundcast.sources.tables import write_table

LABEL = "t_won_round"
CATEGORICAL = ("weapon", "attacker_team_name", "user_team_name", "map")
FEATURES = (
    "attacker_x",
    "attacker_y",
    "attacker_z",
    "user_x",
    "user_y",
    "user_z",
    "weapon",
    "bomb_site",
    "is_bomb_planted",
    "round_time_left",
    "attacker_alive_count",
    "user_alive_count",
    "attacker_team_name",
    "user_team_name",
    "map",
    "is_pistol_round",
)


def code_column(name: str) -> str:
    """Return the output column name that `CodeTables.with_codes` uses for a categorical column."""
    return f"{name.removesuffix('_name')}_code"


@dataclass(frozen=True)
class ModelColumns:
    """A model's 0/1 label column, ordered feature columns and categorical features to encode."""

    label: str
    features: tuple[str, ...]
    categorical: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not self.features or self.label in self.features:
            raise ValueError(
                "a model needs features, and its label cannot be one of them"
            )
        if unknown_columns := set(self.categorical) - set(self.features):
            raise ValueError(
                f"only features can be encoded, not {sorted(unknown_columns)}"
            )

    def source(self, name: str) -> str:
        """Return the name of a feature's numeric column after `CodeTables.with_features`."""
        return code_column(name) if name in self.categorical else name

    def with_derived(self, df: DataFrame) -> DataFrame:
        """Add derived features and validate the presence and types of the feature columns."""
        if "is_pistol_round" in self.features and "round" in df.columns:
            df = df.withColumn("is_pistol_round", game.is_pistol_round())
        _require_columns(df, self.features, "feature")
        for field in df.select(*set(self.features) - set(self.categorical)).schema:
            if not isinstance(field.dataType, NumericType | BooleanType):
                raise SchemaError(
                    f"the feature column {field.name} is no number; encode it"
                )
        return df

    def require_label(self, df: DataFrame) -> None:
        """Raise a `SchemaError` if the label column is missing."""
        _require_columns(df, [self.label], "label")


KILL_COLUMNS = ModelColumns(LABEL, FEATURES, CATEGORICAL)


def _require_columns(df: DataFrame, names: Sequence[str], role: str) -> None:
    existing_columns = {name.lower() for name in df.columns}
    if missing := [name for name in names if name.lower() not in existing_columns]:
        raise SchemaError(f"the table lacks the {role} column {', '.join(missing)}")


@dataclass(frozen=True)
class CodeTables:
    """Ordinal encoding of the categorical values seen during training.

    A code is the value's rank among its column's distinct values, in code point order with nulls
    last. ``table`` has the columns ``column_name``, ``code``, ``value`` and ``n_rows``. It is kept
    as a DataFrame because raw strings are long-tailed and their cardinality grows with the data.
    """

    table: DataFrame
    columns: ModelColumns = KILL_COLUMNS

    @classmethod
    def fit(cls, df: DataFrame, columns: ModelColumns = KILL_COLUMNS) -> "CodeTables":
        """Count and rank the values of all categorical columns, cast to strings, in one scan."""
        _require_columns(df, columns.categorical, "feature")
        map_entries = (
            (F.lit(name), F.col(name).cast("string")) for name in columns.categorical
        )
        value_map = F.create_map(*chain.from_iterable(map_entries)).cast(
            "map<string, string>"
        )
        value_counts = (
            df.select(F.explode(value_map).alias("column_name", "value"))
            .groupBy("column_name", "value")
            .agg(F.count("*").alias("n_rows"))
        )
        ranked = with_position(
            value_counts, ["column_name"], [F.asc_nulls_last("value")], "code"
        )
        table = ranked.select(
            "column_name", F.col("code").cast("int"), "value", "n_rows"
        )
        return cls(checkpoint(table), columns)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, columns: ModelColumns = KILL_COLUMNS
    ) -> "CodeTables":
        """Load the code tables written by `save`."""
        files.require_path(spark, path, "code tables")
        return cls(checkpoint(spark.read.parquet(path)), columns)

    def save(self, path: str) -> None:
        """Write the codes as a Parquet table, overwriting any existing data."""
        write_table(self.table, path)

    @cached_property
    def _sizes(self) -> dict[str, tuple[int, int]]:
        """Cardinality and byte size per column, so one large column does not inflate the others."""
        sizes = self.table.groupBy("column_name").agg(
            F.count("*"), F.sum(row_bytes(self.table))
        )
        sizes_by_column = {
            name: (n_values, n_bytes) for name, n_values, n_bytes in sizes.collect()
        }
        return {
            name: sizes_by_column.get(name, (0, 0)) for name in self.columns.categorical
        }

    @property
    def unseen_codes(self) -> dict[str, int]:
        """Each column's code for values not seen during training: its highest code plus one."""
        return {name: n_values for name, (n_values, _) in self._sizes.items()}

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Add a `code_column` per categorical column. Unseen values never change existing codes."""
        for name, (_, n_bytes) in self._sizes.items():
            codes = self.table.filter(F.col("column_name") == name).select(
                F.col("value").alias("_value"), F.col("code").alias(code_column(name))
            )
            df = df.drop(code_column(name)).withColumn(
                "_value", F.col(name).cast("string")
            )
            df = join_lookup(df, codes, ["_value"], n_bytes).drop("_value")
        return df.fillna(
            {code_column(name): code for name, code in self.unseen_codes.items()}
        )

    def with_features(self, df: DataFrame) -> DataFrame:
        """Add derived features and category codes, keeping all input columns."""
        return self.with_codes(self.columns.with_derived(df))


def build_training_matrix(kills: DataFrame, codes: CodeTables) -> DataFrame:
    """Return ``row_id``, the numeric features and the label. Missing values are not imputed."""
    columns = codes.columns
    features = (F.col(columns.source(name)).alias(name) for name in columns.features)
    return nan_to_null(
        codes.with_features(kills).select("row_id", *features, columns.label)
    )


def encode_new_kills(
    deaths: DataFrame, headers: DataFrame, codes: CodeTables
) -> DataFrame:
    """Encode newly parsed kills with the training codes, counting unseen values in ``n_unseen``."""
    kills = (
        deaths.filter(F.col("attacker_name").isNotNull())
        .join(
            headers.select("match_id", F.col("map_name").alias("map")),
            "match_id",
            "left",
        )
        .withColumns(game.team_names())
    )
    is_unseen = [
        F.col(code_column(name)) == code for name, code in codes.unseen_codes.items()
    ]
    return codes.with_codes(kills).select(
        "match_id",
        "tick",
        "user_steamid",
        *map(code_column, CATEGORICAL),
        sum(map(game.flag, is_unseen), F.lit(0)).alias("n_unseen"),
    )
