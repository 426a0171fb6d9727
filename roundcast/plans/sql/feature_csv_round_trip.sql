SELECT * REPLACE (
    nullif(demo_file, '') AS demo_file, nullif(weapon, '') AS weapon, nullif(map, '') AS map,
    nullif(attacker_name, '') AS attacker_name, nullif(user_name, '') AS user_name,
    nullif(attacker_team_name, '') AS attacker_team_name,
    nullif(user_team_name, '') AS user_team_name)
FROM $clean_kills
