SELECT p.match_id, p.tick, user_steamid, s.tick AS state_tick, x, y, z, last_place_name
FROM (SELECT *, row_number() OVER () AS plant FROM bomb_planted) p
LEFT JOIN (SELECT * FROM $clean_ticks WHERE x + y + z IS NOT NULL) s
    ON s.match_id = p.match_id AND steamid = user_steamid AND s.tick <= p.tick
QUALIFY row_number() OVER (PARTITION BY plant ORDER BY s.tick DESC) = 1
