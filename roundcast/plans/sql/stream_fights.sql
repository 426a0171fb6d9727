WITH deaths AS (
    SELECT *, if(tick - lag(tick) OVER (PARTITION BY match_id ORDER BY tick) <= 320, 0, 1) AS opens
    FROM (SELECT DISTINCT match_id, tick, user_steamid, user_pending_team_num FROM player_death))
SELECT match_id, min(tick) AS start_tick, max(tick) AS end_tick, count(*) AS deaths,
    count(*) FILTER (user_pending_team_num = 2) AS t_deaths,
    count(*) FILTER (user_pending_team_num = 3) AS ct_deaths
FROM (SELECT *, sum(opens) OVER (PARTITION BY match_id ORDER BY tick) AS fight FROM deaths)
GROUP BY match_id, fight
