WITH segments AS (
    SELECT *, if(round IN (1, 13), 1, 0) AS is_pistol_round FROM $evaluable_predictions),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name, map, is_pistol_round ORDER BY probability)
        + (count(*) OVER (PARTITION BY model_name, map, is_pistol_round, probability) - 1) / 2
        AS mid_rank
    FROM segments)
SELECT model_name, map, is_pistol_round, count(*) AS n_rows,
    avg((label = prediction)::INT) AS accuracy, avg(loss) AS log_loss,
    (avg(mid_rank) FILTER (label = 1) - (sum(label) + 1) / 2) / nullif(sum(1 - label), 0) AS auc
FROM ranked
GROUP BY ALL
