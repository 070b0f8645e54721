"""Column expressions shared by all jobs. All of them run in the JVM, with no Python UDFs."""
