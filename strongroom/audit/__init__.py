"""Data quality checks for the staging table and the vault."""
