"""Readers for the raw archives, saved facet files and Parquet tables."""
