"""Entity-level sentiment analysis for news crawls, built on Apache Spark."""

__version__ = "0.1.0"
