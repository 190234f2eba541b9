"""Column expressions. All use Spark built-in functions, so no rows are serialized to Python."""
