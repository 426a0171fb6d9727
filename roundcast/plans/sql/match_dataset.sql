SELECT * EXCLUDE (match_id) FROM $kill_features
