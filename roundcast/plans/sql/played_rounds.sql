-- One row per round: its latest start and the end that was reported first.
SELECT match_id, round, start_tick, end_tick, winner, reason
FROM $round_intervals
WHERE start_tick IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY match_id, round ORDER BY seq) = 1
