WITH low_points AS (
    SELECT * FROM $evaluable_predictions
    QUALIFY row_number() OVER (
        PARTITION BY model_name, map, demo_file, round
        ORDER BY winner_chance, tick, prediction_id) = 1)
SELECT model_name, map,
    (row_number() OVER (PARTITION BY model_name, map ORDER BY winner_chance, demo_file, round))::INT
        AS comeback_rank,
    demo_file, round, tick, label, winner_chance
FROM low_points
QUALIFY comeback_rank <= 10
