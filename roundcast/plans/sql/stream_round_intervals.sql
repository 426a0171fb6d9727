SELECT *,
    (SELECT count(DISTINCT tick) - 1 FROM round_start s
        WHERE s.match_id = r.match_id AND s.round = r.round) AS restarts
FROM $played_rounds r
