"""Data quality checks for the raw logs and the star schema."""
