"""E-commerce and clickstream analytics on Spark: streaming KPIs, rollups, visit histories and audience profiles."""

__version__ = "0.2.0"
