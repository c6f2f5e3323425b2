"""Builders for scalar Spark SQL expressions.

Each function takes and returns SQL strings, so it works with ``selectExpr``, ``F.expr`` and
``spark.sql``, and a document's few dozen field expressions can be sent to the JVM in one call.
"""
