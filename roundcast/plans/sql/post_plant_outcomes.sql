WITH plants AS (
    SELECT * FROM $coded_plants p JOIN $tick_rounds r USING (match_id, tick)
    WHERE winner IN ('T', 'CT')
    QUALIFY row_number() OVER (PARTITION BY match_id, round ORDER BY tick, bomb_site) = 1)
SELECT map_name AS map, bomb_site, t_alive - ct_alive AS t_advantage, count(*) AS rounds,
    count(*) FILTER (winner = 'T') AS t_wins, avg((winner = 'T')::INT) AS t_win_rate,
    avg((end_tick - tick) / 64) AS mean_seconds
FROM plants
LEFT JOIN $side_strength s USING (match_id, tick)
LEFT JOIN demo_headers USING (match_id)
GROUP BY ALL
