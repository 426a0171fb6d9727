"""Builders for small test tables. All names, paths and corrupt values are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from roundcast.sources.schemas import TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

EDGE_CASE_NAMES = [
    "plain",
    "Plain",
    " padded ",
    " ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "carriage\rreturn",
    "windows\r\nbreak",
    "\n",
    "\ttab",
    "#hash",
    "NA",
    "null",
    "NaN",
    "007",
    "\uff5a\u9727",
    "\U0001f98a",
]


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the declared schema, filling missing columns with nulls."""
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in TABLES[table_name].items()]
    )
    return pa.Table.from_pylist(rows, schema)


def frame(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Return the result of `make_arrow_table` as a Spark DataFrame."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def add_part_file(folder: Path | str, table_name: str, rows: list[dict]) -> str:
    """Append a Parquet part file to a table and return the table's path."""
    table_path = Path(folder) / f"{table_name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    # Spark ignores files with a leading underscore, so a running stream never reads a partial file.
    pq.write_table(make_arrow_table(table_name, rows), table_path / "_unfinished")
    (table_path / "_unfinished").rename(
        table_path / f"part-{len(list(table_path.iterdir()))}.parquet"
    )
    return str(table_path)


def write_tables(folder: Path | str, **tables: list[dict]) -> str:
    """Write all declared tables to a folder. Omitted tables are written empty."""
    for name in TABLES:
        add_part_file(folder, name, tables.get(name, []))
    return str(folder)


def make_kill(match_id: int, tick: int, attacker: int, victim: int) -> dict:
    """Build a `player_death` row in which a T kills a CT."""
    return {
        "match_id": match_id,
        "tick": tick,
        "attacker_steamid": attacker,
        "attacker_pending_team_num": 2,
        "user_steamid": victim,
        "user_pending_team_num": 3,
    }


def make_example_match(
    match_id: int = 1, path: str = "C:\\demos\\final.dem", **header
) -> dict:
    """Build a two-round match of two Ts against three CTs, with a death for each boundary case."""
    team_by_player = {"t1": 2, "t2": 2, "c1": 3, "c2": 3, "c3": 3}
    deaths = [
        (100, "t1", "c1", {"c1"}),
        (225, "t1", "c1", {"c1"}),
        (225, "t1", "c1", {"c1"}),
        (1100, "c2", "t2", {"c1", "t2"}),
        (1500, "t1", "c2", {"c1", "c2", "t2"}),
        (1700, "c3", "t1", {"t1"}),
        (2135, "t2", "t1", {"t1"}),
        (2500, None, "c1", {"c1", "t1"}),
        (3180, "t2", "t2", {"c1", "t1", "t2"}),
        (3300, "c2", "c3", {"c3"}),
    ]
    tables = {
        "demo_headers": [
            {
                "path": path,
                "map_name": "de_test",
                "arrived_at": datetime(2025, 3, 1),
                **header,
            }
        ],
        "round_start": [
            {"round": n, "tick": tick} for n, tick in [(1, 0), (1, 100), (2, 2000)]
        ],
        "round_end": [
            {"seq": seq, "round": seq + 1, "tick": tick, "winner": winner}
            for seq, (tick, winner) in enumerate(
                [(50, None), (1500, "T"), (3200, "CT")]
            )
        ],
        "bomb_planted": [
            {"tick": 1100, "user_last_place_name": "BombsiteB"},
            {"tick": 1700, "user_last_place_name": "BombsiteA"},
        ],
        "player_death": [
            {
                "tick": tick,
                "attacker_name": attacker,
                "attacker_pending_team_num": team_by_player.get(attacker),
                "user_name": victim,
                "user_pending_team_num": team_by_player[victim],
            }
            for tick, attacker, victim, _ in deaths
        ],
        "player_ticks": [
            {
                "tick": tick,
                "steamid": steamid,
                "game_time": tick / 10,
                "round_start_time": 10.0 if tick < 2000 else 200.0,
                "is_warmup_period": False,
                "is_alive": name not in dead_players,
                "team_num": team_by_player[name],
            }
            for tick, dead_players in {
                tick: dead_players for tick, _, _, dead_players in deaths
            }.items()
            for steamid, name in enumerate(team_by_player)
        ],
    }
    return {
        name: [{"match_id": match_id, **row} for row in rows]
        for name, rows in tables.items()
    }


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate random low-cardinality tables with frequent ties, duplicates and overlaps.

    The data is skewed: match 0 holds a third of the telemetry. Ticks include block boundaries
    and extreme values.
    """
    rng = random.Random(seed)
    ticks = [-8200, -1, 0, 1, 320, 321, 641, 961, 8191, 8192, 8193, 8500, 10**15]
    ticks += range(12_000, 90_000, 6_000)
    teams = [2, 2, 2, 3, 3, 3, 0, 1, None]
    sides = ["T", "T", "T", "CT", "CT", "CT", None, "t", ""]
    places = [
        "BombsiteA",
        "BombsiteB",
        "A",
        "BombsiteBBombsite",
        "bombsitea",
        "Ramp",
        "",
        None,
    ]
    maps = ["de_a", "de_a", "de_a", "de_b", "DE_A", "de_a ", "", None]
    round_numbers = [None, -1, 0, 1, 1, 1, 2, 2, 3, 3, 4, 5, 13, 13, 14, 14, 15, 15]
    names = [*EDGE_CASE_NAMES, "", None]
    choice = rng.choice

    def sample_match_id() -> int:
        return 0 if rng.random() < 1 / 3 else rng.randrange(1, 9)

    def sample_measurement(*values: float) -> float | None:
        return (
            choice([None, math.nan]) if rng.random() < 0.06 else float(choice(values))
        )

    def sample_position(prefix: str) -> dict:
        return {
            prefix + axis: sample_measurement(-256, -1, 0, 300, 400, 511.75)
            for axis in "xyz"
        }

    def sample_timestamp() -> datetime:
        return datetime(2025, 3, 31, 23, 30) + timedelta(
            days=choice([0, 1, 40]), hours=choice([0, 1])
        )

    def with_duplicates(rows: list[dict]) -> list[dict]:
        all_rows = rows + rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(all_rows)
        return all_rows

    def sample_player(role: str) -> dict:
        return {
            f"{role}_steamid": choice([*range(7), None]),
            f"{role}_name": choice(names),
            f"{role}_pending_team_num": choice(teams),
            **sample_position(f"{role}_"),
        }

    paths = [
        "a/x.dem",
        "b\\x.dem",
        "x.dem",
        "y.dem",
        "c\\d/z.dem",
        "w.DEM",
        "v.dem.tmp",
        "u.dem",
    ]
    headers = [
        {
            "match_id": match_id,
            "path": path,
            "map_name": choice(maps),
            "recorded_at": choice(
                [sample_timestamp(), sample_timestamp(), sample_timestamp(), None]
            ),
            "arrived_at": sample_timestamp(),
        }
        for match_id, path in [*enumerate(rng.sample(paths, len(paths))), (99, "y.dem")]
    ]
    headers[0]["path"] = "hot.dem"
    player_ticks = [
        {
            "match_id": match_id,
            "tick": tick,
            "steamid": steamid,
            "game_time": sample_measurement(
                *[tick % 97 + 0.5] * 8, tick % 97 + 0.4, tick % 97 + 1.5
            ),
            "round_start_time": sample_measurement(*[10] * 9, 11),
            "is_warmup_period": choice([*[False] * 8, True, None]),
            "is_alive": choice([True, True, True, False, None]),
            "team_num": choice(teams),
            "last_place_name": choice(places),
            **sample_position(""),
        }
        for match_id in range(8)
        for tick in rng.sample(ticks, len(ticks) - 3)
        for steamid in rng.sample(range(7), choice([1, 5, 7]))
    ]
    round_starts = [
        {
            "match_id": sample_match_id(),
            "tick": choice(ticks[:16]),
            "round": choice(round_numbers),
        }
        for _ in range(170)
    ]
    round_ends = [
        {
            "match_id": sample_match_id(),
            "seq": seq,
            "tick": choice(ticks),
            "round": (round_number := choice(round_numbers)) and round_number + 1,
            "winner": choice(sides[:7]),
            "reason": choice(["bomb_defused", "", None]),
        }
        for seq in range(170)
    ]
    bomb_plants = [
        {
            "match_id": sample_match_id(),
            "tick": choice(ticks),
            "user_steamid": choice([*range(8), None]),
            "user_last_place_name": choice(places),
        }
        for _ in range(70)
    ]
    deaths = [
        {"match_id": sample_match_id(), "tick": choice(ticks), "weapon": choice(names)}
        | sample_player("attacker")
        | sample_player("user")
        for _ in range(600)
    ]
    rosters = [
        {
            "match_id": sample_match_id(),
            "seq": seq,
            "steamid": choice([*range(25), None]),
            "name": choice(names[-6:]),
            "team_number": choice(teams),
        }
        for seq in range(150)
    ]
    kills = [
        {
            "row_id": row_id,
            "demo_file": choice(["a.dem", "A.dem", "", "#b.dem"]),
            "tick": choice([*ticks, None]),
            "round": choice([1, 2, 13]),
            "attacker_name": choice(names),
            "user_name": choice(names),
            "weapon": choice(names[::2]),
            "bomb_site": choice([0, 1, 2]),
            "is_bomb_planted": choice([0, 1]),
            "round_time_left": sample_measurement(-10, -3, 0, 10, 99.5),
            "attacker_alive_count": choice([-1, 0, 1, 2, None]),
            "user_alive_count": choice([0, 1, 2, 3, None]),
            "attacker_team_name": choice(sides),
            "user_team_name": choice(sides[:6]),
            "t_won_round": choice([0, 1]),
            "map": choice(maps[:-2]) if row_id % 9 else None,
        }
        | sample_position("attacker_")
        | sample_position("user_")
        for row_id in rng.sample(range(-100_000, 300_000), 400)
    ]
    models = ["a", "a", "a", "B", "\uff5a", "\U0001f98a", "one-class"]
    prediction_log = [
        {
            "prediction_id": prediction_id,
            "model_name": (model := choice(models)),
            "demo_file": choice(names[:12]),
            "map": choice(maps),
            "round": choice([1, 2, 13]),
            "tick": choice(ticks[7:14]),
            "attacker_name": choice(names[-5:]),
            "attacker_team_name": choice(sides),
            "probability": (
                0.9
                if model == "one-class"
                else sample_measurement(0, 0.5, 1, -1, rng.random())
            ),
            "label": 1 if model == "one-class" else choice([0, 0, 0, 1, 1, 1, None, 2]),
            "scored_at": sample_timestamp(),
        }
        for prediction_id in range(900)
    ]
    return {
        "demo_headers": headers,
        "player_info": rosters,
        "player_ticks": with_duplicates(player_ticks),
        "round_start": with_duplicates(round_starts),
        "round_end": round_ends,
        "bomb_planted": with_duplicates(bomb_plants),
        "player_death": with_duplicates(deaths),
        "processed_kills": kills,
        "prediction_log": with_duplicates(prediction_log),
    }
