WITH states AS (SELECT DISTINCT * FROM player_ticks)
SELECT d.match_id, d.tick, attacker_steamid, user_steamid, weapon,
    a.last_place_name AS attacker_last_place_name, a.team_num AS attacker_team_num,
    a.is_alive AS attacker_is_alive,
    u.last_place_name AS user_last_place_name, u.team_num AS user_team_num,
    u.is_alive AS user_is_alive
FROM player_death d
LEFT JOIN states a ON a.match_id = d.match_id AND a.tick = d.tick AND a.steamid = attacker_steamid
LEFT JOIN states u ON u.match_id = d.match_id AND u.tick = d.tick AND u.steamid = user_steamid
