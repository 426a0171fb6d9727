WITH matches AS (
    SELECT match_id FROM demo_headers UNION SELECT match_id FROM player_ticks
    UNION SELECT match_id FROM round_start UNION SELECT match_id FROM round_end
    UNION SELECT match_id FROM bomb_planted UNION SELECT match_id FROM player_death),
untimed AS (
    SELECT match_id FROM bomb_planted
    ANTI JOIN (SELECT * FROM $round_clock WHERE round_time IS NOT NULL) c USING (match_id, tick)),
stateless AS (SELECT match_id FROM player_death ANTI JOIN player_ticks USING (match_id, tick)),
facts AS (
    SELECT match_id,
        match_id IN (SELECT match_id FROM demo_headers) AS has_header,
        match_id IN (SELECT match_id FROM demo_headers WHERE ends_with(path, '.dem')) AS is_demo,
        match_id IN (SELECT match_id FROM player_ticks) AS has_ticks,
        match_id IN (SELECT match_id FROM round_start WHERE round = 1) AS has_first_round,
        match_id IN (SELECT match_id FROM round_end WHERE round > 1) AS has_round_end,
        (SELECT count(*) FROM round_end WHERE match_id = m.match_id AND round IS NULL)
            AS unnumbered_ends,
        (SELECT count(*) FROM untimed WHERE match_id = m.match_id) AS plants_without_clock,
        (SELECT count(*) FROM stateless WHERE match_id = m.match_id) AS deaths_without_state
    FROM matches m)
SELECT *, has_header AND is_demo AND has_ticks AND has_first_round AND has_round_end
    AND unnumbered_ends = 0 AND plants_without_clock = 0 AS accepted
FROM facts
