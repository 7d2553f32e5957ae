"""Multi-touch marketing attribution on Spark, from raw web-analytics events to channel marts."""

__version__ = "0.1.0"
