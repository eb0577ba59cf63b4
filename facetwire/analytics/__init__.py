"""Analytical queries over the archives, implemented as DataFrame transformations."""
