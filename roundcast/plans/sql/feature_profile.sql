SELECT feature, t_won_round, count(*) AS n_rows, count(*) - count(value) AS n_missing,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
    stddev_samp(value) AS std_value
FROM $clean_kills
UNPIVOT INCLUDE NULLS (value FOR feature IN (
    attacker_x, attacker_y, attacker_z, user_x, user_y, user_z, bomb_site, is_bomb_planted,
    round_time_left, attacker_alive_count, user_alive_count))
GROUP BY ALL
