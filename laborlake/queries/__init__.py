"""Built-in queries. Each takes a SparkSession and the folder of landed tables and returns a DataFrame.

A query may have a companion ``<name>.sql``, an independent reference implementation that the tests run in DuckDB.
"""
