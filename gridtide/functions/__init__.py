"""Scalar and aggregate expressions.

Every function takes and returns Spark SQL strings for use with ``F.expr``, ``selectExpr`` or ``where``. The
feature table needs hundreds of expressions, and a SQL string takes one JVM call, whereas ``Column``
arithmetic takes several per operator. Both produce the same Catalyst expressions.
"""
