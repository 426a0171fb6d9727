WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name ORDER BY probability)
        + (count(*) OVER (PARTITION BY model_name, probability) - 1) / 2 AS mid_rank
    FROM $evaluable_predictions)
SELECT model_name, count(*) AS n_rows,
    count(*) FILTER (label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (label = 0 AND prediction = 0) AS tn,
    (tp + tn) / n_rows AS accuracy,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    list_avg([tp / nullif(tp + fn, 0), tn / nullif(tn + fp, 0)]) AS balanced_accuracy,
    avg(loss) AS log_loss,
    (avg(mid_rank) FILTER (label = 1) - (tp + fn + 1) / 2) / nullif(tn + fp, 0) AS auc
FROM ranked
GROUP BY model_name
