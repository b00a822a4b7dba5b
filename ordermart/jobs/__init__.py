"""Job entry points.

Each job takes a SparkSession and an input directory and returns a DataFrame. Jobs that write tables
also accept an output ``root``. If it is omitted, they use a scratch directory that exists for the
lifetime of the application.
"""
