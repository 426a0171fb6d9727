SELECT map_name AS map, last_place_name AS place, side, count(*) AS samples,
    count(DISTINCT steamid) AS players, count(DISTINCT (match_id, round)) AS rounds,
    count(DISTINCT (match_id, round)) FILTER (winner = side) AS wins, wins / rounds AS win_rate
FROM (SELECT DISTINCT *, if(team_num = 2, 'T', 'CT') AS side FROM player_ticks) t
JOIN $tick_rounds r USING (match_id, tick)
LEFT JOIN demo_headers USING (match_id)
WHERE is_alive AND team_num IN (2, 3) AND last_place_name <> '' AND winner IN ('T', 'CT')
GROUP BY map_name, last_place_name, side
