WITH codes AS $label_encoders,
kills AS (
    SELECT row_number() OVER () AS kill, match_id, tick, user_steamid,
        weapon, attacker_team_name, user_team_name, map_name AS map
    FROM $clean_deaths d LEFT JOIN demo_headers USING (match_id)
    WHERE attacker_name IS NOT NULL),
cells AS (
    SELECT * FROM kills UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (weapon, attacker_team_name, user_team_name, "map"))),
coded AS (
    SELECT k.*, c.code IS NULL AS is_unseen,
        coalesce(c.code, (SELECT count(*) FROM codes WHERE column_name = k.column_name))::INT
            AS code
    FROM cells k
    LEFT JOIN codes c ON c.column_name = k.column_name AND c.value IS NOT DISTINCT FROM k.value)
SELECT match_id, tick, user_steamid,
    max(code) FILTER (column_name = 'weapon') AS weapon_code,
    max(code) FILTER (column_name = 'attacker_team_name') AS attacker_team_code,
    max(code) FILTER (column_name = 'user_team_name') AS user_team_code,
    max(code) FILTER (column_name = 'map') AS map_code,
    (count(*) FILTER (is_unseen))::INT AS n_unseen
FROM coded
GROUP BY kill, match_id, tick, user_steamid
