"""Spark SQL expression builders: each returns a SQL string for `selectExpr`, `F.expr` or a view."""
