"""Retail analytics on Spark: shop reports, store data cleaning and customer segmentation."""

__version__ = "0.1.0"
