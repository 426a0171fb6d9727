-- The distinct living players of each side, and the least clock reading, at each tick.
SELECT match_id, tick,
    count(DISTINCT steamid) FILTER (is_alive AND team_num = 2) AS t_alive,
    count(DISTINCT steamid) FILTER (is_alive AND team_num = 3) AS ct_alive,
    round_even(min(game_time - round_start_time) FILTER (NOT is_warmup_period), 0) AS clock
FROM $clean_ticks
GROUP BY ALL
