WITH duels AS $duels
SELECT d.*, t.tick AS trade_tick, t.attacker_steamid AS avenger_steamid,
    (t.tick - d.tick) / 64 AS delay_seconds
FROM duels d
JOIN duels t ON t.match_id = d.match_id AND t.user_steamid = d.attacker_steamid
    AND t.tick - d.tick BETWEEN 1 AND 320
QUALIFY row_number() OVER (
    PARTITION BY d.match_id, d.tick, d.attacker_steamid, d.user_steamid
    ORDER BY t.tick, t.attacker_steamid) = 1
