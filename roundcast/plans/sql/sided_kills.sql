-- The kills across sides, with the living players of T and of CT.
SELECT *,
    if(attacker_team_name = 'T', attacker_alive_count + 1, user_alive_count) AS t_alive,
    if(attacker_team_name = 'T', user_alive_count, attacker_alive_count + 1) AS ct_alive
FROM $clean_kills
WHERE attacker_team_name || '-' || user_team_name IN ('T-CT', 'CT-T')
    AND attacker_alive_count IS NOT NULL AND user_alive_count IS NOT NULL
