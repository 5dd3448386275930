"""A stock-trade warehouse on Spark: cleaning, encoding, streaming, reports and risk models."""

__version__ = "0.1.0"
