"""Scalar helpers that build Spark SQL expression strings.

Each function takes column names or expressions and returns an expression that can be used in
`selectExpr`, `where`, `F.expr` and `spark.sql`. All are independent of the session time zone.
"""
