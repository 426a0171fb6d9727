SELECT column_name,
    (row_number() OVER (PARTITION BY column_name ORDER BY value NULLS LAST) - 1)::INT AS code,
    value, count(*) AS n_rows
FROM processed_kills
UNPIVOT INCLUDE NULLS (value FOR column_name IN (weapon, attacker_team_name, user_team_name, "map"))
GROUP BY column_name, value
