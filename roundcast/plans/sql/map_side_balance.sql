WITH rounds AS (
    SELECT map_name AS map, if(round IN (1, 13), 1, 0) AS is_pistol_round, winner
    FROM $played_rounds r LEFT JOIN demo_headers USING (match_id)
    WHERE winner IN ('T', 'CT'))
SELECT CASE grouping(map, is_pistol_round) WHEN 0 THEN 'map_pistol' WHEN 1 THEN 'map' ELSE 'all' END
        AS level,
    map, is_pistol_round, count(*) AS rounds, count(*) FILTER (winner = 'T') AS t_wins,
    avg((winner = 'T')::INT) AS t_win_rate
FROM rounds
GROUP BY ROLLUP (map, is_pistol_round)
HAVING count(*) > 0
