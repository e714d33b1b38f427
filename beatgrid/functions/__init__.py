"""SQL expression builders for geometry, grids, text and dates. Nothing here triggers a Spark job.

Builders take and return Spark SQL expression strings for `selectExpr`, `where` and `F.expr`. A spatial
predicate has dozens of terms; passing it as a string takes one JVM call instead of one call per term.
The `rings`, `trapezoids` and `wkb` modules are executor-side helpers that process one shape at a time.
"""
