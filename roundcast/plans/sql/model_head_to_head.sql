WITH calls AS (
    SELECT *, label = prediction AS is_right, (probability - label) ** 2 AS squared_error
    FROM $evaluable_predictions
    QUALIFY row_number() OVER (
        PARTITION BY model_name, demo_file, tick ORDER BY prediction_id DESC) = 1)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_moments,
    count(*) FILTER (a.is_right AND b.is_right) AS both_right,
    count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a_right,
    count(*) FILTER (NOT a.is_right AND b.is_right) AS only_b_right,
    count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS both_wrong,
    avg(a.squared_error) AS brier_a, avg(b.squared_error) AS brier_b
FROM calls a JOIN calls b USING (demo_file, tick)
WHERE a.model_name < b.model_name
GROUP BY ALL
