"""Column expressions used by the operators: all built-in Spark functions,
evaluated in the JVM, except the Unicode name key (a small vectorised helper)."""
