WITH first_kills AS (
    SELECT * FROM $clean_deaths d JOIN $tick_rounds r USING (match_id, tick)
    WHERE attacker_team_name <> user_team_name AND winner IN ('T', 'CT')
    QUALIFY tick = min(tick) OVER (PARTITION BY match_id, round)),
openings AS (
    SELECT match_id, round, winner, (tick - start_tick) / 64 AS seconds,
        min(attacker_team_name) AS side
    FROM first_kills
    GROUP BY ALL
    HAVING count(DISTINCT attacker_team_name) = 1)
SELECT map_name AS map, side, count(*) AS rounds, count(*) FILTER (winner = side) AS wins,
    avg((winner = side)::INT) AS win_rate, avg(seconds) AS mean_seconds
FROM openings LEFT JOIN demo_headers USING (match_id)
GROUP BY ALL
