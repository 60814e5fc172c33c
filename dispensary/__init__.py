"""Retail-pharmacy analytics on Spark DataFrames.

Operators are pure functions from DataFrames to DataFrames; ``plans`` holds the
named jobs that read a table location and run them; ``streaming`` keeps the
same results current with Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
