"""Daily natural-gas price and flow forecasting on Apache Spark."""

__version__ = "0.1.0"
