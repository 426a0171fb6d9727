SELECT match_id, tick, count(DISTINCT steamid) AS players,
    count(DISTINCT steamid) FILTER (is_alive AND team_num = 2) AS t_alive,
    count(DISTINCT steamid) FILTER (is_alive AND team_num = 3) AS ct_alive
FROM player_ticks
WHERE NOT is_warmup_period
GROUP BY ALL
