"""Column expressions: JSON contract checks, time arithmetic and text encodings.

Everything here builds ``pyspark.sql.Column`` objects from built-in functions,
so it runs inside whole-stage code generation with no Python in the data path.
"""
