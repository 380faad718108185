"""Column expressions: rules, scores, decoding and formatting.

Everything here builds a ``pyspark.sql.Column`` from built-in functions, so
it stays inside whole-stage code generation and works on batch and
streaming DataFrames alike.
"""
