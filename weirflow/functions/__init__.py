"""Column expressions, mostly for parsing untrusted input. They run in the JVM and return null instead of raising."""
