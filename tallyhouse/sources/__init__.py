"""Readers for statement files, rule files, Parquet tables and earlier exports."""
