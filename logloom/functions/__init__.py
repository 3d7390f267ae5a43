"""Spark SQL expression builders for log values.

Each function takes a SQL expression string (usually a column name) and returns another, for use in
``selectExpr``, ``F.expr`` or a feed declaration. Using strings keeps declarations as plain data, and
a seventy-column projection takes one JVM call instead of thousands.

The expressions use only built-in functions, never raise on malformed values, and give the same result
regardless of the session's time zone or ANSI mode.
"""
