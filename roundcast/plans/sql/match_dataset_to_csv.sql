SELECT * FROM $match_dataset
