"""Intermediate results of the report pipeline, for tracing a reported value back to its source.

Each function runs the pipeline up to one step over the full dataset and returns the row keys with
the columns that step produces.
"""
