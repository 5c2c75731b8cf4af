"""Column expressions composed of built-in Spark functions, so that they run inside the JVM."""
