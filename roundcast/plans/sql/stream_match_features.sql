SELECT * FROM $kill_features
