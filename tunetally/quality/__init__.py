"""Data quality checks. The tests compare each check with its DuckDB reference query in ``sql/``."""
