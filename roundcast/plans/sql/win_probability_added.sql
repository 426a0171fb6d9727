WITH changes AS (
    SELECT *, if(attacker_team_name = 'T', 1, -1) * (probability - lag(probability, 1, 0.5) OVER (
        PARTITION BY model_name, demo_file, round ORDER BY tick, prediction_id)) AS swing
    FROM (
        SELECT DISTINCT * FROM prediction_log
        WHERE NOT isnan(probability) AND probability BETWEEN 0 AND 1))
SELECT model_name, attacker_name, count(*) AS kills, sum(greatest(swing, 0)) AS gained,
    sum(greatest(-swing, 0)) AS lost, max(swing) + 0.0 AS best_swing
FROM changes
WHERE attacker_name IS NOT NULL AND attacker_team_name IN ('T', 'CT')
GROUP BY ALL
