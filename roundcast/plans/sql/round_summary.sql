WITH rounds AS $played_rounds,
placed AS $tick_rounds,
deaths AS (
    SELECT match_id, round, count(*) AS deaths, min(tick) AS first_death_tick
    FROM (SELECT DISTINCT * FROM $clean_deaths) JOIN placed USING (match_id, tick)
    GROUP BY ALL),
plants AS (
    SELECT match_id, round, min(tick) AS plant_tick
    FROM bomb_planted JOIN placed USING (match_id, tick)
    GROUP BY ALL),
runs AS (
    SELECT *, round - row_number() OVER (PARTITION BY match_id, winner ORDER BY round) AS run
    FROM rounds)
SELECT match_id, round, start_tick, end_tick, winner, reason,
    (end_tick - start_tick) / 64 AS seconds, coalesce(deaths.deaths, 0) AS deaths,
    first_death_tick, plant_tick,
    count(*) FILTER (winner = 'T') OVER so_far AS t_wins,
    count(*) FILTER (winner = 'CT') OVER so_far AS ct_wins,
    count(winner) OVER (PARTITION BY match_id, winner, run ORDER BY round) AS streak
FROM runs LEFT JOIN deaths USING (match_id, round) LEFT JOIN plants USING (match_id, round)
WINDOW so_far AS (PARTITION BY match_id ORDER BY round)
