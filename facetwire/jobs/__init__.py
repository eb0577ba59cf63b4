"""Batch jobs: each reads an archive or table and writes its results under a target folder."""
