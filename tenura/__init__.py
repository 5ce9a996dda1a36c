"""Spark jobs for churn and recurring-revenue analytics in subscription businesses."""

__version__ = "0.1.0"
