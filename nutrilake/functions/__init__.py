"""Column builders: pure Spark SQL expressions reused by the operators."""
