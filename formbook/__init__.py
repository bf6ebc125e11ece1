"""Point-in-time player features, ridge models and line pricing on Apache Spark."""

__version__ = "0.1.0"
