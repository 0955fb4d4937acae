"""Column expression helpers. Each takes column names or SQL and runs as generated JVM code."""
