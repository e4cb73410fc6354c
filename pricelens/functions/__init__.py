"""Column expressions: text, numbers, volumes, HTML and JSON-LD helpers.

Each function takes and returns a ``pyspark.sql.Column`` so it can be used
inside any projection and stays within Spark's JVM expressions.
"""
