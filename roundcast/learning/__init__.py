"""Train models that predict the round winner from the kill feature table."""
