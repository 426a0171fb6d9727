-- Each kill of a known player by one of the other side, once.
SELECT DISTINCT match_id, tick, attacker_steamid, user_steamid
FROM $clean_deaths
WHERE attacker_steamid <> user_steamid AND attacker_team_name <> user_team_name
