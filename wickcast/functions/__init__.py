"""Spark SQL expression builders.

These functions take and return SQL strings for ``selectExpr``, ``where`` and ``expr``. This keeps
formulas readable and defines a table of 45 features in one Spark call instead of thousands.
All expressions behave the same regardless of session time zone or ANSI mode.
"""
