"""Composed models: Silver cleaning, staging, the star schema, histories and reports."""
