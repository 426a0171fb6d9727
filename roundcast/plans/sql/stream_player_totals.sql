SELECT steamid, count(*) FILTER (won) AS kills, count(*) FILTER (NOT won) AS deaths,
    count(DISTINCT match_id) AS n_matches
FROM $duel_results
GROUP BY steamid
