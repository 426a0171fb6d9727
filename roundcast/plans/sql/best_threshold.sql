WITH candidates AS (
    SELECT DISTINCT model_name, probability AS threshold,
        sum(label) OVER up_to AS fn, sum(1 - label) OVER up_to AS tn,
        sum(label) OVER (PARTITION BY model_name) - fn AS tp,
        sum(1 - label) OVER (PARTITION BY model_name) - tn AS fp
    FROM $evaluable_predictions
    WINDOW up_to AS (PARTITION BY model_name ORDER BY probability))
SELECT model_name, threshold, (tp / (tp + fn) + tn / (tn + fp)) / 2 AS balanced_accuracy,
    tp::BIGINT AS tp, fp::BIGINT AS fp, fn::BIGINT AS fn, tn::BIGINT AS tn
FROM candidates
WHERE tp + fn > 0 AND tn + fp > 0
QUALIFY row_number() OVER (
    PARTITION BY model_name ORDER BY tp * (tn + fp) + tn * (tp + fn) DESC, threshold) = 1
