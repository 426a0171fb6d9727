SELECT match_id, tick, team_num, CASE team_num WHEN 2 THEN 'T' WHEN 3 THEN 'CT' END AS team_name,
    count(*) FILTER (is_alive) AS alive_count
FROM player_ticks
WHERE team_num IS NOT NULL
GROUP BY ALL
