"""Forecasting, scoring and segmentation models, fitted with Spark aggregations or MLlib."""
