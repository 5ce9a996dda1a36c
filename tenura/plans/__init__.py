"""The core build: staging, features, the customer dimension, the churn fact table and three reports."""
