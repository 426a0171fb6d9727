WITH alive AS $alive_counts
SELECT d.match_id, d.tick, attacker_name, user_name, attacker_team_name, user_team_name,
    if(attacker_team_name = 'T', 1, 0) AS is_t_attacker,
    a.alive_count - 1 AS attacker_alive_count, u.alive_count AS user_alive_count
FROM $clean_deaths d
LEFT JOIN alive a ON a.match_id = d.match_id AND a.tick = d.tick
    AND a.team_name IS NOT DISTINCT FROM attacker_team_name
LEFT JOIN alive u ON u.match_id = d.match_id AND u.tick = d.tick
    AND u.team_name IS NOT DISTINCT FROM user_team_name
WHERE attacker_name IS NOT NULL
