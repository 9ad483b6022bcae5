"""Ingestion, anomaly detection, reporting and forecasting for weather-station networks on Spark."""

__version__ = "0.1.0"
