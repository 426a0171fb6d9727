-- The first reported end event whose span covers each tick of a death or plant.
SELECT r.*, t.tick
FROM (SELECT match_id, tick FROM player_death UNION SELECT match_id, tick FROM bomb_planted) t
JOIN $round_intervals r ON r.match_id = t.match_id AND t.tick > start_tick AND t.tick <= end_tick
QUALIFY row_number() OVER (PARTITION BY t.match_id, t.tick ORDER BY seq) = 1
