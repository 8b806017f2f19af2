"""Operators from DataFrames to DataFrames; each core step is a Spark join, aggregate or window."""
