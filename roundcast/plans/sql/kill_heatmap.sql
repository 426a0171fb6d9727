SELECT map, user_team_name,
    floor(user_x / 256)::BIGINT AS cell_x, floor(user_y / 256)::BIGINT AS cell_y,
    count(*) AS deaths, count(*) / sum(count(*)) OVER (PARTITION BY map, user_team_name) AS share,
    avg(t_won_round) AS t_win_rate
FROM $clean_kills
WHERE user_team_name IN ('T', 'CT') AND user_x + user_y IS NOT NULL
GROUP BY map, user_team_name, cell_x, cell_y
