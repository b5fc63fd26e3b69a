"""Column expression helpers. All of them use only built-in Spark SQL functions and take input columns by name."""
