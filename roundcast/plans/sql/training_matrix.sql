SELECT row_id, attacker_x, attacker_y, attacker_z, user_x, user_y, user_z,
    (dense_rank() OVER (ORDER BY k.weapon NULLS LAST) - 1)::INT AS weapon,
    bomb_site, is_bomb_planted, round_time_left, attacker_alive_count, user_alive_count,
    (dense_rank() OVER (ORDER BY k.attacker_team_name NULLS LAST) - 1)::INT AS attacker_team_name,
    (dense_rank() OVER (ORDER BY k.user_team_name NULLS LAST) - 1)::INT AS user_team_name,
    (dense_rank() OVER (ORDER BY k.map NULLS LAST) - 1)::INT AS map,
    if(round IN (1, 13), 1, 0) AS is_pistol_round, t_won_round
FROM $clean_kills k
