"""Game rules implemented as column expressions.

In an event, ``user_*`` is the subject (the victim or the planter) and ``attacker_*`` the killer.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Game and recording constants: timers, team numbers, site codes and file suffix.
TICKS_PER_SECOND = 64
ROUND_SECONDS = 115
BOMB_SECONDS = 40
PISTOL_ROUNDS = (1, 13)
T_TEAM, CT_TEAM = 2, 3
TEAMS = (T_TEAM, CT_TEAM)
SIDES = ("T", "CT")
SITE_PREFIX = "Bombsite"
NO_SITE, SITE_A, SITE_B = 0, 1, 2
RECORDING_SUFFIX = ".dem"

AXES = ("x", "y", "z")


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def side_name(team_col: str) -> Column:
    """Map a team number to 'T' or 'CT', or to null for spectators."""
    team = F.col(team_col)
    return F.when(team == T_TEAM, "T").when(team == CT_TEAM, "CT")


def team_names() -> dict[str, Column]:
    """Return the attacker and victim side columns, derived from their pending (respawn) teams."""
    roles = ("attacker", "user")
    return {
        f"{role}_team_name": side_name(f"{role}_pending_team_num") for role in roles
    }


def t_won(winner_col: str = "winner") -> Column:
    """Return the label: 1 if T won, or 0 if CT won or there was no winner."""
    return flag(F.col(winner_col) == "T")


def is_pistol_round(
    round_col: str = "round", pistol_rounds: Sequence[int] = PISTOL_ROUNDS
) -> Column:
    """Return 1 for the first round of each half, when players can only afford pistols, else 0."""
    return flag(F.col(round_col).isin(*pistol_rounds))


def site_letter(place_col: str) -> Column:
    """Strip the site prefix from a place name, e.g. 'BombsiteA' becomes 'A'."""
    return F.replace(F.col(place_col), F.lit(SITE_PREFIX), F.lit(""))


def site_code(place_col: str) -> Column:
    """Encode a place name as 1 for site A, 2 for site B and 0 otherwise."""
    letter = site_letter(place_col)
    return F.when(letter == "A", SITE_A).when(letter == "B", SITE_B).otherwise(NO_SITE)


def site_code_without_lookahead() -> Column:
    """Return a kill's ``bomb_site``, masked to `NO_SITE` before the plant to avoid leakage."""
    return F.when(F.col("is_bomb_planted") == 0, NO_SITE).otherwise(F.col("bomb_site"))


def is_recording(path_col: str = "path") -> Column:
    """Return whether a path has the suffix of a finished recording (case-sensitive)."""
    return F.col(path_col).endswith(RECORDING_SUFFIX)


def file_name(path_col: str = "path") -> Column:
    """Extract the file name from a POSIX or Windows path."""
    return F.substring_index(F.substring_index(path_col, "\\", -1), "/", -1)


def is_live() -> Column:
    """Return whether a player state is outside warm-up, or null if unknown."""
    return ~F.col("is_warmup_period")


def elapsed_seconds() -> Column:
    """Return the seconds since round start for a player state; negative during the buy phase."""
    return F.col("game_time") - F.col("round_start_time")


def round_to_seconds(seconds: Column) -> Column:
    """Round to whole seconds, half to even. Adding zero normalizes -0.0 to 0.0."""
    return F.rint(seconds) + 0.0


def seconds_between(start_tick_col: str, end_tick_col: str) -> Column:
    """Return the game time between two ticks, in seconds."""
    return (F.col(end_tick_col) - F.col(start_tick_col)) / TICKS_PER_SECOND


def time_left(
    is_planted: Column,
    clock_col: str = "clock",
    plant_clock_col: str = "plant_clock",
    round_seconds: int = ROUND_SECONDS,
    bomb_seconds: int = BOMB_SECONDS,
) -> Column:
    """Return the seconds left on the round timer, or the bomb timer if planted. Can be negative."""
    bomb_time_left = bomb_seconds - (F.col(clock_col) - F.col(plant_clock_col))
    return F.when(is_planted, bomb_time_left).otherwise(
        round_seconds - F.col(clock_col)
    )


def is_enemy_kill() -> Column:
    """Return whether the attacker and victim are on opposing sides."""
    attacker_team = F.col("attacker_pending_team_num")
    victim_team = F.col("user_pending_team_num")
    return (
        attacker_team.isin(*TEAMS)
        & victim_team.isin(*TEAMS)
        & (attacker_team != victim_team)
    )


def has_position() -> Column:
    """Return whether all three coordinates of a player state are non-null."""
    return F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("z").isNotNull()


def distance(left_prefix: str, right_prefix: str) -> Column:
    """Return the Euclidean distance between two positions, given their x/y/z column prefixes."""
    dx, dy, dz = (
        F.col(left_prefix + axis) - F.col(right_prefix + axis) for axis in AXES
    )
    return F.sqrt(dx * dx + dy * dy + dz * dz)
