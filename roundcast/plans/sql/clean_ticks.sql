-- Player states with NaN as null.
SELECT * REPLACE (
    if(isnan(game_time), NULL, game_time) AS game_time,
    if(isnan(round_start_time), NULL, round_start_time) AS round_start_time,
    if(isnan(x), NULL, x) AS x,
    if(isnan(y), NULL, y) AS y,
    if(isnan(z), NULL, z) AS z)
FROM player_ticks
