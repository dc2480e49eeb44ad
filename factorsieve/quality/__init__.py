"""Data quality checks for feeds and stored tables. Parquet enforces no constraints, so these jobs report violations."""
