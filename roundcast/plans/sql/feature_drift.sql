WITH binned AS (
    SELECT batch, floor(COLUMNS('_[xy]$') / 512)::BIGINT, floor(COLUMNS('_z$') / 64)::BIGINT,
        floor(round_time_left / 10)::BIGINT AS round_time_left,
        weapon, bomb_site, is_bomb_planted, attacker_alive_count, user_alive_count,
        attacker_team_name, user_team_name, map, round IN (1, 13) AS is_pistol_round
    FROM $union_feature_batches),
bins AS (
    SELECT feature, count(*) FILTER (batch = 'old') AS n_old, count(*) FILTER (batch = 'new') AS n
    FROM (SELECT COLUMNS(*)::VARCHAR FROM binned)
    UNPIVOT INCLUDE NULLS (bin FOR feature IN (COLUMNS(* EXCLUDE (batch))))
    GROUP BY feature, bin),
shares AS (
    SELECT *, n_old / nullif(sum(n_old) OVER (PARTITION BY feature), 0) AS old_share,
        n / nullif(sum(n) OVER (PARTITION BY feature), 0) AS new_share
    FROM bins)
SELECT feature, sum(n_old)::BIGINT AS n_training, sum(n)::BIGINT AS n_new,
    sum(abs(new_share - old_share)) / 2 AS shift,
    sum((old_share = 0)::INT * new_share) AS unseen_share
FROM shares
GROUP BY feature
