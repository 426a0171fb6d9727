SELECT model_name, least(floor(10 * probability), 9)::INT AS bin, count(*) AS n_rows,
    avg(probability) AS mean_probability, avg(label) AS t_win_rate,
    avg((probability - label) ** 2) AS brier
FROM $evaluable_predictions
GROUP BY ALL
