SELECT match_id, seq, e.round - 1 AS round,
    (SELECT max(tick) FROM round_start s WHERE s.match_id = e.match_id AND s.round = e.round - 1)
        AS start_tick,
    tick AS end_tick, winner, reason,
    (SELECT max(tick) FROM round_start s WHERE s.match_id = e.match_id AND s.round = 1)
        AS first_round_tick,
    max(tick) OVER (PARTITION BY match_id) AS last_end_tick
FROM round_end e
WHERE e.round > 1
