SELECT match_id, tag.name AS gamer_tag, mate.seq, team_number, mate.name AS teammate_name
FROM (
    SELECT * FROM player_info
    WHERE name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id, name ORDER BY seq) = 1) tag
JOIN player_info mate USING (match_id, team_number)
