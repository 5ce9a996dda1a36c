"""Machine learning models trained on customer data.

Spark aggregates the training rows into counts per feature combination, a lossless summary whose size does not grow
with the data. When that summary has only a few thousand values, the exact optimum is computed in NumPy; larger
models are fitted in Spark.
"""
