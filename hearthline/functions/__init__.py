"""Scalar and aggregate expression builders that take and return Spark SQL strings.

Expressions can be nested and passed directly to ``selectExpr``, ``where`` or ``functions.expr``. They
use only Spark's built-in functions.
"""
