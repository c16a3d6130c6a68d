"""Machine learning jobs on the store's data. Tests compare each model with a simple baseline on held-out data."""
