"""Column expressions shared by operators and jobs; all built-in, JVM-side."""
