"""Operators: DataFrame-to-DataFrame steps of cleaning, checking and merging feed batches."""
