"""A retail sales warehouse on PySpark: cleaning, star schema, reports and delivery risk."""

__version__ = "0.1.0"
