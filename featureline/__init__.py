"""featureline: a Spark-native feature store.

Raw broker records are validated against a versioned event contract, reduced per
entity in tumbling windows, stored as a date-partitioned offline history and as a
latest-value online table, and joined to labels as of each label's time to build
leak-free training data. Everything is expressed with DataFrames, Spark SQL
functions and Structured Streaming, so the same code runs on a laptop and on a
cluster.
"""

__version__ = "0.1.0"
