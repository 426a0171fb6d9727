WITH predictions AS $evaluable_predictions,
classes AS (
    SELECT model_name, class::VARCHAR AS entry,
        coalesce(avg((label = class)::INT) FILTER (prediction = class), 0) AS precision,
        coalesce(avg((prediction = class)::INT) FILTER (label = class), 0) AS recall,
        coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
        count(*) FILTER (label = class) AS support,
        avg((label = prediction)::INT) AS accuracy
    FROM (SELECT DISTINCT model_name, unnest([label, prediction]) AS class FROM predictions)
    JOIN predictions USING (model_name)
    GROUP BY model_name, class)
SELECT * FROM classes
UNION ALL
SELECT model_name, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT,
    max(accuracy)
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', weighted_avg(precision, support), weighted_avg(recall, support),
    weighted_avg(f1, support), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model_name
