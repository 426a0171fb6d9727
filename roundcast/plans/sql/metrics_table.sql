WITH cells AS (
    SELECT model_name, entry, unnest(['precision', 'recall', 'f1-score', 'support']) AS metric,
        unnest([precision, recall, f1, support::DOUBLE]) AS value
    FROM $classification_report)
SELECT model_name, metric,
    max(value) FILTER (entry = '0') AS class_0, max(value) FILTER (entry = '1') AS class_1,
    accuracy,
    max(value) FILTER (entry = 'macro avg') AS macro_avg,
    max(value) FILTER (entry = 'weighted avg') AS weighted_avg,
    auc
FROM cells JOIN $evaluate_predictions e USING (model_name)
GROUP BY ALL
