"""Scalar expression builders that take and return Spark SQL expression strings.

Using strings instead of ``Column`` objects lets one definition serve both the DataFrame API
(``selectExpr``, ``aliased_columns``) and catalog views. All compile to built-in functions.
"""
