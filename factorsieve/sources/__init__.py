"""Data sources and storage: schemas, Parquet tables, landed feed files, SQL access and databases."""
