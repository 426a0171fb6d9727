SELECT match_id, tick, round_even(elapsed, 0) + 0.0 AS round_time
FROM (
    SELECT DISTINCT match_id, tick, game_time - round_start_time AS elapsed
    FROM $clean_ticks
    WHERE NOT is_warmup_period)
