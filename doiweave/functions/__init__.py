"""Column expressions composed of built-in Spark functions, all of which run in the JVM."""
