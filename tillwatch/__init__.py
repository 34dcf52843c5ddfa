"""Fraud analytics for mobile-money ledgers, built on Spark DataFrames."""

__version__ = "0.1.0"
