WITH moments AS (
    SELECT * FROM $tick_rounds r LEFT JOIN $side_strength s USING (match_id, tick)),
kills AS (
    SELECT *, row_number() OVER () AS kill
    FROM player_death JOIN moments USING (match_id, tick)
    WHERE attacker_name IS NOT NULL),
plants AS (SELECT * FROM $coded_plants p JOIN moments USING (match_id, tick))
SELECT k.match_id, k.tick, attacker_name, user_name, k.round, p.tick AS plant_tick,
    coalesce(p.bomb_site, 0) AS bomb_site, if(p.tick IS NULL, 0, 1) AS is_bomb_planted,
    if(p.tick IS NULL, 115 - k.clock, 40 - (k.clock - p.clock)) AS round_time_left
FROM kills k
LEFT JOIN plants p ON p.match_id = k.match_id AND p.round = k.round AND p.tick <= k.tick
QUALIFY row_number() OVER (PARTITION BY kill ORDER BY p.tick DESC, p.bomb_site) = 1
