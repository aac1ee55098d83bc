"""Basketball forecasts and betting-market analytics on Apache Spark."""

__version__ = "0.1.0"
