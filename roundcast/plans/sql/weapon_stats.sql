WITH kills AS (
    SELECT *, sqrt(
        (attacker_x - user_x) ** 2 + (attacker_y - user_y) ** 2 + (attacker_z - user_z) ** 2)
        AS distance
    FROM $clean_kills
    WHERE attacker_team_name IN ('T', 'CT'))
SELECT attacker_team_name, weapon, count(*) AS kills,
    count(*) / sum(count(*)) OVER (PARTITION BY attacker_team_name) AS share,
    avg(if(attacker_team_name = 'T', t_won_round, 1 - t_won_round)) AS win_rate,
    quantile_cont(distance, 0.5) AS median_distance, quantile_cont(distance, 0.9) AS p90_distance
FROM kills
GROUP BY attacker_team_name, weapon
