"""Native column expressions that run no Python on the executors.

Each function takes column names and returns a Column. Those in ``draws`` and ``geometry`` return SQL strings
instead, so they can be embedded in SQL lambda expressions.
"""
