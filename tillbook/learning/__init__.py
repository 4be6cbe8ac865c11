"""Machine learning models trained on historical retail data, each with an evaluation on held-out data."""
