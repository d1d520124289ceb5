"""equilens: equity panel analytics on Spark DataFrames.

The library cleans a monthly security file and quarterly company accounts,
merges them into a company-month panel, and runs the size-and-momentum and
three-pass-regression forecasting studies on that panel. Every operator is a
``DataFrame -> DataFrame`` function; every job reads its inputs from a folder
of Parquet tables given as an argument.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
