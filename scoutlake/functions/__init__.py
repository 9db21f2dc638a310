"""Scalar expressions composed from Spark's built-in functions, with no Python UDFs.

Most take and return Spark SQL strings, so field lists, rules and metrics can be declared as plain data, and a
fifty-column projection takes one call to Spark instead of hundreds. Escape external values with ``sql_text``.
"""
