"""Spark SQL expression builders.

They take and return SQL strings, so they can be nested and used in ``where``, ``selectExpr`` and ``spark.sql``.
The generated expressions use only Spark built-ins and run in the JVM.
"""
