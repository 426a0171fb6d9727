-- Each prediction with a probability and a label, once.
SELECT DISTINCT *, (probability > 0.5)::INT AS prediction,
    if(label = 1, probability, 1 - probability) AS winner_chance,
    -ln(least(greatest(winner_chance, 1e-15), 1 - 1e-15)) AS loss
FROM prediction_log
WHERE label IN (0, 1) AND NOT isnan(probability) AND probability BETWEEN 0 AND 1
