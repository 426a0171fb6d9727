SELECT match_id, tick, replace(user_last_place_name, 'Bombsite', '') AS bomb_site, round,
    round_time::INT AS bomb_plant_time
FROM bomb_planted
JOIN $event_spans s USING (match_id, tick)
LEFT JOIN $round_clock c USING (match_id, tick)
