"""Column expressions built only from Spark's own functions, so they stay in
generated JVM code and never call Python per row."""
