SELECT DISTINCT model_name, probability AS threshold,
    (sum(label) OVER at_or_above)::BIGINT AS tp, (sum(1 - label) OVER at_or_above)::BIGINT AS fp,
    tp / nullif(sum(label) OVER (PARTITION BY model_name), 0) AS tpr,
    fp / nullif(sum(1 - label) OVER (PARTITION BY model_name), 0) AS fpr,
    tp / (tp + fp) AS precision
FROM $evaluable_predictions
WINDOW at_or_above AS (PARTITION BY model_name ORDER BY probability DESC)
