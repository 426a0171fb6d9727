WITH rounds AS (SELECT * FROM $played_rounds WHERE winner IN ('T', 'CT'))
SELECT map_name AS map, p.round AS pistol_round, p.winner, count(*) AS pistols,
    count(*) FILTER (a.winner = p.winner) AS won_next,
    count(*) FILTER (a.winner = p.winner AND b.winner = p.winner) AS won_both,
    avg((a.winner = p.winner)::INT) AS conversion_rate
FROM rounds p
JOIN rounds a ON a.match_id = p.match_id AND a.round = p.round + 1
JOIN rounds b ON b.match_id = p.match_id AND b.round = p.round + 2
LEFT JOIN demo_headers h ON h.match_id = p.match_id
WHERE p.round IN (1, 13)
GROUP BY ALL
