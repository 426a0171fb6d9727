WITH appearances AS (
    SELECT steamid, match_id, recorded_at,
        count(*) FILTER (won) AS kills, count(*) FILTER (NOT won) AS deaths
    FROM $duel_results d JOIN demo_headers USING (match_id)
    WHERE recorded_at IS NOT NULL
    GROUP BY ALL)
SELECT steamid, match_id, row_number() OVER last_ten AS match_number, kills, deaths,
    coalesce(sum(kills) OVER last_ten, 0)::BIGINT AS prior_kills,
    coalesce(sum(deaths) OVER last_ten, 0)::BIGINT AS prior_deaths,
    prior_kills / nullif(prior_kills + prior_deaths, 0) AS form
FROM appearances
WINDOW last_ten AS (
    PARTITION BY steamid ORDER BY recorded_at, match_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
