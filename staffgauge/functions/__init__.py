"""Scalar and aggregate expressions.

Each helper takes and returns Spark SQL expression strings, for use in ``selectExpr``, ``where`` and
``functions.expr``. The feature tables have dozens of columns, and a SQL string needs only one JVM
call per column, whereas a ``Column`` tree needs several calls per node.
"""
