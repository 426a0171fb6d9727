-- Each team's round wins. Which side it played is a vote of its players' states at the round's end.
WITH seats AS (
    SELECT match_id, steamid, team_number
    FROM player_info
    WHERE steamid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id, steamid ORDER BY seq) = 1),
votes AS (
    SELECT match_id, tick AS end_tick, sum(if(team_num = team_number, 1, -1)) AS unswapped
    FROM (SELECT DISTINCT match_id, tick, steamid, team_num FROM player_ticks)
    JOIN seats USING (match_id, steamid)
    WHERE team_num IN (2, 3) AND team_number IN (2, 3)
    GROUP BY ALL),
wins AS (
    SELECT match_id, if(winner = 'T', 1, -1) * coalesce(unswapped, 0) AS for_team_2
    FROM $played_rounds LEFT JOIN votes USING (match_id, end_tick)
    WHERE winner IN ('T', 'CT'))
SELECT match_id, count(*) AS rounds,
    count(*) FILTER (for_team_2 > 0) AS team_2_wins,
    count(*) FILTER (for_team_2 < 0) AS team_3_wins,
    count(*) FILTER (for_team_2 = 0) AS unassigned,
    CASE WHEN team_2_wins > team_3_wins THEN 2 WHEN team_2_wins < team_3_wins THEN 3 END
        AS winning_team
FROM wins
GROUP BY match_id
