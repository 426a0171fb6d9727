SELECT d.match_id, d.tick, attacker_name, user_name, r.round, winner, reason,
    if(winner = 'T', 1, 0) AS t_won_round,
    CASE
        WHEN attacker_name IS NULL THEN 'no_attacker'
        WHEN (d.tick > live.tick) IS NOT TRUE THEN 'before_live'
        WHEN (d.tick <= over.tick) IS NOT TRUE THEN 'after_live'
        WHEN r.round IS NULL THEN 'between_rounds'
        ELSE 'kill'
    END AS status
FROM player_death d
LEFT JOIN $event_spans r USING (match_id, tick)
LEFT JOIN (SELECT match_id, max(tick) AS tick FROM round_start WHERE round = 1 GROUP BY ALL) live
    USING (match_id)
LEFT JOIN (SELECT match_id, max(tick) AS tick FROM round_end WHERE round > 1 GROUP BY ALL) over
    USING (match_id)
