"""Column expressions that use only built-in Spark functions, so they are evaluated in the JVM."""
