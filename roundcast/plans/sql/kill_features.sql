-- The feature table with each row's match.
WITH alive AS $alive_counts
SELECT DISTINCT d.match_id, regexp_extract(path, '[^/\\]*\z') AS demo_file, d.tick, s.round,
    attacker_x, attacker_y, attacker_z, attacker_name, user_x, user_y, user_z, user_name, weapon,
    CASE p.bomb_site WHEN 'A' THEN 1 WHEN 'B' THEN 2 ELSE 0 END AS bomb_site,
    if(p.tick <= d.tick, 1, 0) AS is_bomb_planted,
    if(p.tick <= d.tick, 40 - (round_time - bomb_plant_time), 115 - round_time) AS round_time_left,
    a.alive_count - 1 AS attacker_alive_count, u.alive_count AS user_alive_count,
    attacker_team_name, user_team_name, if(e.winner = 'T', 1, 0) AS t_won_round, map_name AS map
FROM $clean_deaths d
JOIN demo_headers h ON h.match_id = d.match_id
JOIN $event_spans s ON s.match_id = d.match_id AND s.tick = d.tick
JOIN round_end e ON e.match_id = d.match_id AND e.round = s.round + 1
LEFT JOIN $bomb_plants p ON p.match_id = d.match_id AND p.round = s.round
LEFT JOIN $round_clock c ON c.match_id = d.match_id AND c.tick = d.tick
LEFT JOIN alive a ON a.match_id = d.match_id AND a.tick = d.tick
    AND a.team_name IS NOT DISTINCT FROM attacker_team_name
LEFT JOIN alive u ON u.match_id = d.match_id AND u.tick = d.tick
    AND u.team_name IS NOT DISTINCT FROM user_team_name
WHERE attacker_name IS NOT NULL AND d.tick > first_round_tick AND ends_with(path, '.dem')
