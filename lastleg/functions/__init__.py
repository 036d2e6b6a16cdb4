"""Column expression helpers. Inputs are column names or Spark SQL strings, and all expressions run in the JVM."""
