"""Row-level functions that require no shuffle.

Unless noted otherwise, they take and return Spark SQL expression strings for ``selectExpr``, ``where`` and ``expr``.
"""
