"""Column expressions: all evaluate inside the JVM (no Python per row)."""
