-- Deaths with NaN as null, and the side of each party.
SELECT * REPLACE (
        if(isnan(attacker_x), NULL, attacker_x) AS attacker_x,
        if(isnan(attacker_y), NULL, attacker_y) AS attacker_y,
        if(isnan(attacker_z), NULL, attacker_z) AS attacker_z,
        if(isnan(user_x), NULL, user_x) AS user_x,
        if(isnan(user_y), NULL, user_y) AS user_y,
        if(isnan(user_z), NULL, user_z) AS user_z),
    CASE attacker_pending_team_num WHEN 2 THEN 'T' WHEN 3 THEN 'CT' END AS attacker_team_name,
    CASE user_pending_team_num WHEN 2 THEN 'T' WHEN 3 THEN 'CT' END AS user_team_name
FROM player_death
