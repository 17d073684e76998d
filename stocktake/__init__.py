"""Warehouse inventory ETL, data quality and KPIs on Spark."""

__version__ = "0.1.0"
