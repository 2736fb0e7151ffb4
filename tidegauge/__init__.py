"""Recurring-revenue metrics and business signal detection with Spark."""

__version__ = "0.1.0"
