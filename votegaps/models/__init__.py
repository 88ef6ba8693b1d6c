"""Statistical models of voting pace and log content.

Spark aggregates the logs into counts or moments whose size is independent of the row count.
NumPy operates only on those aggregates.
"""
