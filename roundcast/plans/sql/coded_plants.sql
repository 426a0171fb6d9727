-- Each plant with the code of its site.
SELECT match_id, tick,
    CASE replace(user_last_place_name, 'Bombsite', '') WHEN 'A' THEN 1 WHEN 'B' THEN 2 ELSE 0 END
        AS bomb_site
FROM bomb_planted
