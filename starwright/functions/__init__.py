"""Column expressions for cleaning raw values. All run inside the JVM, and none raises on invalid input."""
