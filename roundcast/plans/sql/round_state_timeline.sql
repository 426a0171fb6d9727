WITH placed AS $tick_rounds,
strength AS $side_strength,
plants AS (
    SELECT match_id, round, tick AS plant_tick, clock AS plant_clock
    FROM bomb_planted JOIN placed USING (match_id, tick) LEFT JOIN strength USING (match_id, tick)
    QUALIFY row_number() OVER (PARTITION BY match_id, round ORDER BY tick) = 1)
SELECT match_id, tick, round, t_alive, ct_alive, if(plant_tick <= tick, 1, 0) AS is_bomb_planted,
    if(plant_tick <= tick, 40 - (clock - plant_clock), 115 - clock) AS round_time_left,
    if(winner = 'T', 1, 0) AS t_won_round
FROM strength JOIN placed USING (match_id, tick) LEFT JOIN plants USING (match_id, round)
