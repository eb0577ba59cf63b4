"""Facet counts, reports and analytics over archives of tweets and RSS news, on Spark."""
