"""martkit: dimensional data marts built as Spark DataFrame jobs.

Subpackages:
  sources    reading inputs and publishing tables (Parquet, delimited text, catalog)
  functions  column expressions: dates, calendars, code decoding
  operators  reusable mart steps: keys, lookups, cleaning, conversion, checks
  plans      the four marts (sales, prices, mushrooms, traffic) composed from them
  streaming  the same marts kept current from append-only streams
"""

__version__ = "0.1.0"
