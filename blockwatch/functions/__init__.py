"""Column expressions: offence decoding, text cleaning, distances and time labels.

Everything here returns a ``pyspark.sql.Column`` built from built-in functions,
so it runs inside whole-stage code generation with no Python in the data path.
"""
