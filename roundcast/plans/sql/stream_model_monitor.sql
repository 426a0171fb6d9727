SELECT p.model_name, p.scored_at::DATE AS scored_on, count(*) AS n_logged,
    count(*) FILTER (isnan(p.probability) OR (p.probability BETWEEN 0 AND 1) IS NOT TRUE)
        AS n_failed,
    count(e.prediction_id) AS n_evaluated, avg((e.label = prediction)::INT) AS accuracy,
    avg(loss) AS log_loss
FROM (SELECT DISTINCT * FROM prediction_log) p
LEFT JOIN $evaluable_predictions e ON e.prediction_id = p.prediction_id
GROUP BY ALL
