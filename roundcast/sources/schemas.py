"""Schema definitions and validation for all input tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

KILL_FEATURES: Schema = {
    "demo_file": "string",
    "tick": "bigint",
    "round": "int",
    "attacker_x": "double",
    "attacker_y": "double",
    "attacker_z": "double",
    "attacker_name": "string",
    "user_x": "double",
    "user_y": "double",
    "user_z": "double",
    "user_name": "string",
    "weapon": "string",
    "bomb_site": "int",
    "is_bomb_planted": "int",
    "round_time_left": "double",
    "attacker_alive_count": "bigint",
    "user_alive_count": "bigint",
    "attacker_team_name": "string",
    "user_team_name": "string",
    "t_won_round": "int",
    "map": "string",
}

MATCH_FEATURES: Schema = {"match_id": "bigint", **KILL_FEATURES}

TABLES: Mapping[str, Schema] = {
    "demo_headers": {
        "match_id": "bigint",
        "path": "string",
        "map_name": "string",
        "recorded_at": "timestamp_ntz",
        "arrived_at": "timestamp_ntz",
    },
    "player_info": {
        "match_id": "bigint",
        "seq": "int",
        "steamid": "bigint",
        "name": "string",
        "team_number": "int",
    },
    "player_ticks": {
        "match_id": "bigint",
        "tick": "bigint",
        "steamid": "bigint",
        "game_time": "double",
        "round_start_time": "double",
        "is_warmup_period": "boolean",
        "is_alive": "boolean",
        "team_num": "int",
        "pending_team_num": "int",
        "x": "double",
        "y": "double",
        "z": "double",
        "last_place_name": "string",
    },
    "round_start": {"match_id": "bigint", "tick": "bigint", "round": "int"},
    "round_end": {
        "match_id": "bigint",
        "seq": "int",
        "tick": "bigint",
        "round": "int",
        "winner": "string",
        "reason": "string",
    },
    "bomb_planted": {
        "match_id": "bigint",
        "tick": "bigint",
        "site": "int",
        "user_name": "string",
        "user_steamid": "bigint",
        "user_last_place_name": "string",
    },
    "player_death": {
        "match_id": "bigint",
        "tick": "bigint",
        "weapon": "string",
        "attacker_steamid": "bigint",
        "attacker_name": "string",
        "attacker_x": "double",
        "attacker_y": "double",
        "attacker_z": "double",
        "attacker_pending_team_num": "int",
        "user_steamid": "bigint",
        "user_name": "string",
        "user_x": "double",
        "user_y": "double",
        "user_z": "double",
        "user_pending_team_num": "int",
    },
    "processed_kills": {"row_id": "bigint", **KILL_FEATURES},
    "prediction_log": {
        "prediction_id": "bigint",
        "model_name": "string",
        "demo_file": "string",
        "map": "string",
        "round": "int",
        "tick": "bigint",
        "attacker_name": "string",
        "attacker_team_name": "string",
        "probability": "double",
        "label": "int",
        "scored_at": "timestamp_ntz",
    },
}

# Narrower stored types that the Parquet reader widens to the declared type without loss.
_COMPATIBLE_TYPES = {
    "bigint": {"int", "smallint", "tinyint"},
    "int": {"smallint", "tinyint"},
    "double": {"float"},
    "timestamp_ntz": {"timestamp"},
}


class SchemaError(ValueError):
    """Raised when a table's columns or types do not match the expected schema."""


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def require_columns(
    df: DataFrame, schema: Schema, description: str, exact: bool = False
) -> None:
    """Raise a `SchemaError` listing every column that is missing or has the wrong type.

    Column names are case-insensitive, as in Spark. Extra columns and narrower numeric types are
    allowed unless ``exact`` is set.
    """
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    errors = []
    for name, dtype in schema.items():
        allowed_types = {dtype} if exact else {dtype, *_COMPATIBLE_TYPES.get(dtype, ())}
        if name not in actual_types:
            errors.append(f"column {name} is missing")
        elif actual_types[name] not in allowed_types:
            errors.append(f"column {name} is {actual_types[name]}, not {dtype}")
    if exact:
        errors += [
            f"column {name} is unexpected"
            for name in actual_types
            if name not in schema
        ]
    if errors:
        raise SchemaError(f"{description}: {'; '.join(errors)}")


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns, since Spark orders NaN above every number."""
    return df.selectExpr(
        *(
            f"nanvl(`{name}`, NULL) AS `{name}`" if dtype == "double" else f"`{name}`"
            for name, dtype in df.dtypes
        )
    )
