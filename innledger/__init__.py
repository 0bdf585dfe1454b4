"""Hotel booking analytics on Spark: a medallion data lake, KPIs and a price model."""

__version__ = "0.2.0"
