"""Column expressions built only from native Spark functions, so they run in the JVM."""
