"""Operators: DataFrame-to-DataFrame steps of the catalogue jobs."""
