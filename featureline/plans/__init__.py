"""Jobs: each function takes a SparkSession and a tables folder (one
``<table>.parquet`` dataset per input table), runs one piece of the feature
store's work with the operators, and returns the result as a DataFrame.

Jobs that write keep their output under the session's shared folder
(``spark.checkpoint.dir``) unless a folder is passed, and return what they wrote,
read back.
"""
