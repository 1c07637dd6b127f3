"""nutrilake: food-product catalogue analytics on Apache Spark.

The library ingests semi-structured product exports, enriches them with
grades, nutrients, a health score and flags, reports on them, clusters
products with MLlib k-means, and keeps the catalogue current from its change
feed with batch or Structured Streaming jobs.  Every operator is a function
from DataFrames to a DataFrame built from Spark SQL expressions, so Catalyst
plans the work and executors run it.
"""

__version__ = "0.1.0"
