"""Column expressions: every function here is evaluated row by row inside the JVM."""
