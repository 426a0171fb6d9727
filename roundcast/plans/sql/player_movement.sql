WITH states AS (
    SELECT *, row_number() OVER (PARTITION BY match_id, steamid ORDER BY tick) AS n
    FROM (SELECT DISTINCT * FROM $clean_ticks)),
moving AS (SELECT * FROM states WHERE is_alive AND NOT is_warmup_period AND x + y + z IS NOT NULL),
steps AS (
    SELECT steamid, sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2 + (a.z - b.z) ** 2) AS length,
        (b.tick - a.tick) / 64 AS time, a.last_place_name <> b.last_place_name AS moved_on
    FROM moving a JOIN (SELECT * REPLACE (n - 1 AS n) FROM moving) b
        USING (match_id, steamid, round_start_time, n))
SELECT steamid, count(*) AS steps, sum(length) AS distance, sum(time) AS seconds,
    median(length / time) AS median_speed, count(*) FILTER (moved_on) AS place_changes
FROM steps
GROUP BY steamid
