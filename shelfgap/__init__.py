"""Retail shelf alerts on Spark: forecast expected sales and alert on shortfalls."""

__version__ = "0.1.0"
