"""Scalar SQL expression builders.

Unless noted, these functions take SQL expressions (including column names) and return a SQL expression.
The results can be nested in f-strings or passed to ``selectExpr``, ``where`` or ``expr``, and run in the JVM.
"""
