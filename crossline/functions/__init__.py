"""Column expressions used across the screener; all run inside the JVM."""
