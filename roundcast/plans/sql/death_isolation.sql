WITH states AS (
    SELECT DISTINCT * FROM $clean_ticks WHERE team_num IN (2, 3) AND x + y + z IS NOT NULL),
gaps AS (
    SELECT v.match_id, v.tick, v.steamid AS user_steamid, m.steamid AS mate,
        sqrt((v.x - m.x) ** 2 + (v.y - m.y) ** 2 + (v.z - m.z) ** 2) AS gap
    FROM states v
    SEMI JOIN player_death d
        ON d.match_id = v.match_id AND d.tick = v.tick AND d.user_steamid = v.steamid
    LEFT JOIN states m ON m.match_id = v.match_id AND m.tick = v.tick AND m.team_num = v.team_num
        AND m.steamid <> v.steamid AND m.is_alive)
SELECT match_id, tick, user_steamid, count(mate) AS mates_alive,
    count(*) FILTER (gap <= 500) AS mates_near,
    first(mate ORDER BY gap, mate) AS nearest_steamid, min(gap) AS nearest_distance
FROM gaps
GROUP BY ALL
