"""Churn, revenue, service and risk analytics.

The analyses share one pattern: pre-aggregate customers to counts per category in a single scan, then run the complex
steps (cubes, windows, subsets) on those aggregates, whose size does not grow with the number of customers.
"""
