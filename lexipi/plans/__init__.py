"""Ready-made jobs over stored tables.

Every function here takes a SparkSession and the folder that holds the
tables (``<folder>/<table>.parquet``) and returns a DataFrame. Constants
ending in ``_SQL`` state the same result in plain SQL over those tables; the
test suite runs them in DuckDB to check the Spark plans.
"""
