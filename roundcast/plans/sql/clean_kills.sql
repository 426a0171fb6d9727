-- The feature table with NaN as null.
SELECT * REPLACE (
    if(isnan(attacker_x), NULL, attacker_x) AS attacker_x,
    if(isnan(attacker_y), NULL, attacker_y) AS attacker_y,
    if(isnan(attacker_z), NULL, attacker_z) AS attacker_z,
    if(isnan(user_x), NULL, user_x) AS user_x,
    if(isnan(user_y), NULL, user_y) AS user_y,
    if(isnan(user_z), NULL, user_z) AS user_z,
    if(isnan(round_time_left), NULL, round_time_left) AS round_time_left)
FROM processed_kills
