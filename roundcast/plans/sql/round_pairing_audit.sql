WITH spans AS (
    SELECT match_id, seq, round, end_tick, start_tick AS start_by_round,
        (SELECT max(tick) FROM round_start s WHERE s.match_id = e.match_id AND s.round = e.seq)
            AS start_by_position
    FROM $round_intervals e)
SELECT s.*, start_by_round IS NOT DISTINCT FROM start_by_position AS agrees,
    count(*) FILTER (tick > start_by_round AND tick <= end_tick) AS deaths_by_round,
    count(*) FILTER (tick > start_by_position AND tick <= end_tick) AS deaths_by_position
FROM spans s LEFT JOIN player_death d ON d.match_id = s.match_id
GROUP BY ALL
