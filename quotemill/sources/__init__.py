"""Readers for input folders, generated reports and a dataset's Parquet tables."""
