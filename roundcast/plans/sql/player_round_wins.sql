SELECT steamid, side, count(*) AS rounds, count(*) FILTER (winner = side) AS wins,
    count(*) FILTER (is_alive) AS survived, avg((winner = side)::INT) AS win_rate
FROM (SELECT DISTINCT *, if(team_num = 2, 'T', 'CT') AS side FROM player_ticks) t
JOIN $played_rounds r ON r.match_id = t.match_id AND end_tick = tick
WHERE team_num IN (2, 3) AND winner IN ('T', 'CT')
GROUP BY ALL
