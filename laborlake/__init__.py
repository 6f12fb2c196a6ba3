"""A job-market warehouse on Spark: from fetched web pages to a star schema and market analyses."""

__version__ = "0.1.0"
