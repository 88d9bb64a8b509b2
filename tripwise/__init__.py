"""Customer analytics on bus-ticket purchase histories, on Spark.

Cleans landed purchase rows and export files, computes recency, frequency and
monetary value per customer, names customer segments, forecasts the next route
and the days until the next purchase, predicts repurchase within 7 or 30 days,
scores those models and publishes the results as delimited files or tables.
"""

__version__ = "0.1.0"
