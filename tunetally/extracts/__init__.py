"""Simple single-step extracts and aggregations. They read the raw tables unless documented otherwise."""
