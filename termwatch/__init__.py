"""Point-in-time student features and dropout-risk models on Apache Spark."""

__version__ = "0.1.0"
