"""Spark-native profitability warehouse: raw extracts to bronze, silver, gold and ranked reports."""

__version__ = "0.1.0"
