WITH deaths AS (
    SELECT DISTINCT *, attacker_steamid IS DISTINCT FROM user_steamid AS is_other
    FROM $clean_deaths d JOIN $tick_rounds r USING (match_id, tick)),
by_round AS (
    SELECT steamid, match_id, round,
        count(*) FILTER (steamid = attacker_steamid AND is_other
            AND attacker_team_name <> user_team_name) AS kills,
        count(*) FILTER (steamid = user_steamid) AS deaths,
        count(*) FILTER (steamid = attacker_steamid AND is_other
            AND attacker_team_name = user_team_name) AS team_kills,
        count(*) FILTER (NOT is_other) AS suicides
    FROM (SELECT *, unnest(list_distinct([attacker_steamid, user_steamid])) AS steamid FROM deaths)
    GROUP BY ALL),
names AS (
    SELECT steamid, name FROM player_info
    WHERE name IS NOT NULL
    GROUP BY steamid, name
    QUALIFY row_number() OVER (PARTITION BY steamid ORDER BY count(*) DESC, name) = 1)
SELECT steamid, name, count(DISTINCT match_id) AS n_matches, sum(r.kills)::BIGINT AS kills,
    sum(r.deaths)::BIGINT AS deaths, sum(team_kills)::BIGINT AS team_kills,
    sum(suicides)::BIGINT AS suicides, max(r.kills) AS best_round,
    sum(r.kills) / nullif(sum(r.deaths), 0) AS kill_death_ratio
FROM by_round r LEFT JOIN names USING (steamid)
WHERE steamid IS NOT NULL
GROUP BY ALL
