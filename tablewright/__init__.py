"""tablewright: grocery-order analytics and film-catalog enrichment on Spark.

The package is a set of functions that take and return DataFrames:

- ``sources``    readers for Parquet tables, CSV files (whole or in chunks) and text lines
- ``functions``  column expressions: line parsing, title ids, exact rounding
- ``operators``  DataFrame operators: order analytics, key checks, ratings, tags,
                 financials, credits graphs, basket mining, sketches, learning
- ``plans``      end-to-end jobs taking ``(spark, base_dir)``, reading the named tables
- ``streaming``  Structured Streaming jobs with checkpointed, restartable state
"""

__version__ = "0.1.0"
