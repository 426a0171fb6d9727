SELECT t_alive, ct_alive, is_bomb_planted, 10 * floor(round_time_left / 10)::BIGINT AS time_bucket,
    count(*) AS kills, count(*) FILTER (t_won_round = 1) AS t_wins, avg(t_won_round) AS t_win_rate
FROM $sided_kills
GROUP BY ALL
