"""Count-based models trained on historical files and orders. Training is an aggregation and prediction is a join."""
