"""Event analytics, cheat detection and experiments for location-based games, on Apache Spark."""

__version__ = "0.1.0"
