"""A Spark pipeline that loads a retail bank's ledger from CSV files into a star schema and reports on it."""

__version__ = "0.1.0"
