"""Sentiment analytics for player reviews of games, built on Spark DataFrames."""

__version__ = "0.1.0"
